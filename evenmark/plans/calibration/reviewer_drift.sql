-- uses: wide_reviews
WITH pooled AS (
    SELECT *, median(score) OVER (PARTITION BY program_id, cycle_year) AS cohort_median
    FROM wide_reviews JOIN cohorts USING (cohort_id)
    WHERE layout IN ('video', 'votes', 'phased') AND kind = 'application' AND phase = 1
), years AS (
    SELECT program_id, reviewer, cycle_year, count(*) AS reviews, median(score) - max(cohort_median) AS leniency
    FROM pooled WHERE reviewer IS NOT NULL GROUP BY ALL
)
SELECT *, lag(cycle_year) OVER w AS previous_year, leniency - lag(leniency) OVER w AS drift
FROM years
WINDOW w AS (PARTITION BY program_id, reviewer ORDER BY cycle_year)
