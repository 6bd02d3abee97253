-- Contacts with cleaned cells, once per person and year.
SELECT DISTINCT cas_id, cycle_year,
       nullif(nullif(trim(COLUMNS(* EXCLUDE (cas_id, cycle_year)), ' '), ''), 'NA') AS '\0'
FROM (
    SELECT cas_id, cycle_year, city, state,
           pharmacy_school_name_0 AS school, pharmacy_school_graduation_date_0 AS graduation_date
    FROM contacts
)
