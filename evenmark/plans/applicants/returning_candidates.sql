-- uses: wide_slots
WITH years AS (
    SELECT cas_id, cycle_year, list(DISTINCT program_id) AS tried,
           median(score) FILTER (kind != 'video') AS score_median
    FROM wide_rows JOIN cohorts USING (cohort_id) LEFT JOIN wide_slots USING (layout, cohort_id, cas_id)
    WHERE layout IN ('video', 'votes', 'phased')
    GROUP BY ALL
)
SELECT cas_id, cycle_year, lag(cycle_year) OVER person AS previous_year, len(tried) AS programs,
       len(list_intersect(tried, lag(tried) OVER person)) AS repeat_programs,
       score_median, score_median - lag(score_median) OVER person AS score_change
FROM years
WINDOW person AS (PARTITION BY cas_id ORDER BY cycle_year)
QUALIFY previous_year IS NOT NULL
