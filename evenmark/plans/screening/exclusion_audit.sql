-- uses: wide_rows
SELECT cohort_id, listed AS last_name,
       count(*) FILTER (people.last_name = listed) AS excluded,
       count(*) FILTER (people.last_name != listed AND lower(people.last_name) = lower(listed)) AS other_case
FROM (SELECT DISTINCT cohort_id, unnest(excluded_last_names) AS listed FROM cohorts)
JOIN wide_rows people USING (cohort_id)
WHERE layout = 'video' AND listed IS NOT NULL
GROUP BY cohort_id, listed
