-- The candidates that dashboards show, with their reviews adjusted among themselves.
-- uses: wide_reviews
SELECT cohort_id, cas_id, kind, slot, score, fit,
       score + (median(score) OVER (PARTITION BY cohort_id, kind)
                - median(score) OVER (PARTITION BY cohort_id, kind, reviewer)) / 2 AS score_adj
FROM wide_rows
LEFT JOIN cohorts USING (cohort_id)
LEFT JOIN wide_reviews USING (layout, cohort_id, cas_id)
WHERE layout = 'video' AND NOT coalesce(list_contains(excluded_last_names, last_name), false)
