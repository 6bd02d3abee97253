WITH delays AS (
    SELECT unnest([cohort_id, NULL]) AS cohort_id, epoch_us(received_at) - epoch_us(entered_at) AS delay
    FROM (SELECT DISTINCT entry_id, cohort_id, entered_at, received_at FROM score_entries)
), sided AS (
    SELECT *, delay < p25 - 1.5 * (p75 - p25) AS is_low, delay > p75 + 1.5 * (p75 - p25) AS is_high
    FROM (
        SELECT *, quantile_cont(delay::DOUBLE, 0.25) OVER box AS p25, median(delay::DOUBLE) OVER box AS p50,
               quantile_cont(delay::DOUBLE, 0.75) OVER box AS p75
        FROM delays
        WINDOW box AS (PARTITION BY cohort_id)
    )
)
SELECT cohort_id, count(*) AS n, min(delay) AS delay_min,
       least(p25, min(delay) FILTER (NOT is_low AND NOT is_high)) AS whisker_low, p25, p50, p75,
       greatest(p75, max(delay) FILTER (NOT is_low AND NOT is_high)) AS whisker_high, max(delay) AS delay_max,
       count(*) FILTER (is_low) AS low_outliers, count(*) FILTER (is_high) AS high_outliers
FROM sided
GROUP BY cohort_id, p25, p50, p75
