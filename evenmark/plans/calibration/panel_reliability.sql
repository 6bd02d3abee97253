-- uses: feed_reviews
WITH kept AS (
    SELECT *, var_samp(score) OVER own AS within_raw, var_samp(score_adj) OVER own AS within_adjusted
    FROM feed_reviews
    WINDOW own AS (PARTITION BY cohort_id, stage, cas_id)
    QUALIFY count(*) OVER own >= 2
)
SELECT cohort_id, stage, count(DISTINCT cas_id) AS candidates, count(*) AS reviews,
       if(count(DISTINCT score) > 1, 1 - avg(within_raw) / var_samp(score), NULL) AS alpha_raw,
       if(count(DISTINCT score_adj) > 1, 1 - avg(within_adjusted) / var_samp(score_adj), NULL) AS alpha_adjusted
FROM kept
GROUP BY ALL
