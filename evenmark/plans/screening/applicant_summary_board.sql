-- uses: board_reviews
WITH totals AS (
    SELECT cohort_id, cas_id,
           median(score_adj) FILTER (kind = 'application') AS app_adj_median,
           list(score_adj ORDER BY slot) FILTER (kind = 'application') AS app_scores,
           median(score_adj) FILTER (kind = 'video') AS vid_adj_median,
           list(score_adj ORDER BY slot) FILTER (kind = 'video') AS vid_scores,
           coalesce(app_adj_median, 0) + coalesce(vid_adj_median, 0) AS total,
           coalesce(median(score) FILTER (kind = 'application'), 0)
               + coalesce(median(score) FILTER (kind = 'video'), 0) AS raw_total,
           CASE WHEN count(score) > 0 AND count(score) = count(fit)
                THEN count(*) FILTER (fit <= 2) END AS low_remarks
    FROM board_reviews
    GROUP BY cohort_id, cas_id
)
SELECT cohort_id, cas_id,
       row_number() OVER (cohort ORDER BY total DESC,
           app_adj_median DESC NULLS LAST, vid_adj_median DESC NULLS LAST, cas_id) AS sheet_rank,
       total AS score_adj,
       [median(raw_total) OVER cohort, total, 60,
        quantile_cont(raw_total, 0.75) OVER cohort, quantile_cont(raw_total, 0.25) OVER cohort] AS score_bullet,
       low_remarks, app_adj_median, app_scores, vid_adj_median, vid_scores
FROM totals
WINDOW cohort AS (PARTITION BY cohort_id)
