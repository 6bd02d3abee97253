-- uses: wide_reviews
WITH totals AS (
    SELECT cohort_id, cas_id, last_name || ', ' || first_name AS app_name,
           median(score) FILTER (kind = 'application') AS app_median,
           median(score) FILTER (kind = 'video') AS vid_median,
           median(score_adj) FILTER (kind = 'application') AS app_adj_median,
           median(score_adj) FILTER (kind = 'video') AS vid_adj_median,
           string_agg(fit::INTEGER, ';' ORDER BY kind DESC, slot) AS fits,
           count(*) FILTER (fit <= 2) AS low,
           count(score) > 0 AND count(score) = count(fit) AS complete
    FROM wide_rows LEFT JOIN wide_reviews USING (layout, cohort_id, cas_id)
    WHERE layout = 'video'
    GROUP BY ALL
)
SELECT cohort_id, cas_id,
       row_number() OVER (PARTITION BY cohort_id ORDER BY score_adj DESC,
           app_adj_median DESC NULLS LAST, vid_adj_median DESC NULLS LAST, cas_id) AS sheet_rank,
       app_name, coalesce(app_median, 0) + coalesce(vid_median, 0) AS score, score_adj,
       app_median, vid_median, app_adj_median, vid_adj_median,
       CASE WHEN complete THEN fits END AS remarks, CASE WHEN complete THEN low END AS low_remarks
FROM (SELECT *, coalesce(app_adj_median, 0) + coalesce(vid_adj_median, 0) AS score_adj FROM totals)
