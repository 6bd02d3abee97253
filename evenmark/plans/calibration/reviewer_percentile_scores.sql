-- uses: feed_slots
SELECT cohort_id, cas_id, stage, count(*) AS reviews,
       median(pct) AS pct_median, min(pct) AS pct_min, max(pct) AS pct_max
FROM (
    SELECT *, ((rank() OVER (own ORDER BY score) - 1) / count(*) OVER own
               + cume_dist() OVER (own ORDER BY score)) / 2 AS pct
    FROM feed_slots
    WHERE is_review
    WINDOW own AS (PARTITION BY cohort_id, stage, reviewer_id)
)
GROUP BY ALL
