-- uses: feed_slots
WITH people AS (
    SELECT DISTINCT cohort_id, cas_id FROM score_entries WHERE stage IN ('leadership', 'preceptor', 'mmi', 'residents')
), adjusted AS (
    SELECT cohort_id, cas_id, stage, fit AS given_fit,
           score + (median(score) OVER (PARTITION BY cohort_id, stage)
                    - median(score) OVER (PARTITION BY cohort_id, stage, reviewer_id)) / 2 AS score_adj
    FROM feed_slots JOIN people USING (cohort_id, cas_id)
    WHERE is_review AND (stage = 'application'
                         OR stage IN ('leadership', 'preceptor', 'mmi', 'residents') AND reviewer_id IS NOT NULL)
), medians AS (
    SELECT cohort_id, cas_id,
           CASE WHEN bool_and(given_fit IS NOT NULL) FILTER (stage != 'application')
                THEN median(given_fit) FILTER (stage != 'application') END AS fit,
           median(score_adj) FILTER (stage = 'leadership') AS leadership,
           median(score_adj) FILTER (stage = 'preceptor') AS preceptor,
           median(score_adj) FILTER (stage = 'mmi') AS mmi,
           median(score_adj) FILTER (stage = 'residents') AS residents,
           median(score_adj) FILTER (stage = 'application') AS app_score
    FROM people LEFT JOIN adjusted USING (cohort_id, cas_id)
    GROUP BY ALL
)
SELECT cohort_id, cas_id,
       row_number() OVER (cohort ORDER BY round(total, 6) DESC NULLS LAST, fit DESC NULLS LAST, cas_id) AS sheet_rank,
       total, fit, leadership, preceptor, mmi, residents, app_score,
       quantile_cont(app_score, 0.25) OVER cohort AS app_p25, median(app_score) OVER cohort AS app_p50,
       quantile_cont(app_score, 0.75) OVER cohort AS app_p75
FROM (SELECT *, list_sum([leadership, preceptor, mmi, residents]) AS total FROM medians)
WINDOW cohort AS (PARTITION BY cohort_id)
