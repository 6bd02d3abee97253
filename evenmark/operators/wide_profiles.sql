-- The cleaned profile of every wide export row.
-- uses: wide_rows
SELECT layout, cohort_id, cas_id, first_name, last_name,
       coalesce(pharmacy_school_name_0, pharmacy_school_name, custom_questions_pharmacy_school) AS school,
       nullif(regexp_extract(coalesce(pharmacy_school_gpa_0, pharmacy_school_gpa),
                             '^[-+]?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS gpa,
       replace(custom_field_interest_1, 'Not Specified', '') AS interest_1,
       replace(custom_field_interest_2, 'Not Specified', '') AS interest_2,
       replace(custom_field_interest_3, 'Not Specified', '') AS interest_3,
       custom_field_school_score AS school_score,
       custom_field_in_house_rec = 'Y' AS in_house_rec
FROM wide_rows
