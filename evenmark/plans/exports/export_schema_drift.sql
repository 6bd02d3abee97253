-- uses: csv_headers
WITH compared AS (
    SELECT cohort_id, kind, header, lag(header) OVER series AS earlier, lag(cycle_year) OVER series AS previous_year
    FROM csv_headers JOIN cohorts USING (cohort_id)
    WHERE is_current
    WINDOW series AS (PARTITION BY program_id, phase, kind ORDER BY cycle_year)
)
SELECT cohort_id, kind, column_name, previous_year,
       CASE WHEN list_contains(header, column_name) THEN 'added' ELSE 'removed' END AS drift
FROM (SELECT *, unnest(list_concat(header, earlier)) AS column_name FROM compared)
WHERE list_contains(header, column_name) != list_contains(earlier, column_name)
