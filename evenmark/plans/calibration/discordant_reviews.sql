-- uses: wide_reviews
WITH reviews AS (
    SELECT *, quantile_cont(score, 0.75) OVER cohort - quantile_cont(score, 0.25) OVER cohort AS cohort_iqr,
           vote_yes AND bool_or(vote_no) OVER colleagues AS contradicted
    FROM wide_reviews
    WHERE layout = 'votes'
    WINDOW cohort AS (PARTITION BY cohort_id),
           colleagues AS (PARTITION BY cohort_id, cas_id ORDER BY slot
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT cohort_id, cas_id, count(*) AS reviews, max(score_adj) - min(score_adj) AS score_spread, cohort_iqr,
       score_spread > cohort_iqr AS wide_spread, coalesce(bool_or(contradicted), false) AS split_vote
FROM reviews
GROUP BY cohort_id, cas_id, cohort_iqr
HAVING wide_spread OR split_vote
