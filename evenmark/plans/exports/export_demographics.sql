-- uses: csv_cells
SELECT cohort_id, kind, cas_id,
       max(cell) FILTER (name = 'first_name') AS first_name,
       max(cell) FILTER (name = 'last_name') AS last_name,
       CASE WHEN count(*) FILTER (is_school) = 1 THEN max(cell) FILTER (is_school) END AS school,
       CASE WHEN count(*) FILTER (is_gpa) = 1 THEN max(number) FILTER (is_gpa) END AS gpa,
       count(*) FILTER (is_school) > 1 OR count(*) FILTER (is_gpa) > 1 AS ambiguous
FROM (
    SELECT *, contains(name, 'gpa') AS is_gpa, contains(name, 'pharmacy_school') AND NOT is_gpa AS is_school
    FROM csv_cells
    WHERE is_current
)
GROUP BY ALL
