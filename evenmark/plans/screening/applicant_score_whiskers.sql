-- uses: board_reviews
WITH measured AS (
    SELECT cohort_id, cas_id, kind AS measure, score_adj AS value FROM board_reviews WHERE score IS NOT NULL
    UNION ALL
    SELECT cohort_id, cas_id, 'fit', fit FROM board_reviews WHERE fit IS NOT NULL
), boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS p25, median(value) OVER box AS p50,
           quantile_cont(value, 0.75) OVER box AS p75,
           value BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS is_near
    FROM measured
    WINDOW box AS (PARTITION BY cohort_id, cas_id, measure)
)
SELECT cohort_id, cas_id, measure, count(*) AS n, least(p25, min(value) FILTER (is_near)) AS whisker_low, p25, p50, p75,
       greatest(p75, max(value) FILTER (is_near)) AS whisker_high,
       coalesce(list(value ORDER BY value) FILTER (NOT is_near), []) AS outliers
FROM boxed
GROUP BY cohort_id, cas_id, measure, p25, p50, p75
