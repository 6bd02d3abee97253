-- uses: wide_profiles, wide_summaries
SELECT cohort_id, cas_id,
       row_number() OVER (PARTITION BY cohort_id ORDER BY score_adj_median DESC NULLS LAST, cas_id) AS sheet_rank,
       first_name, last_name, score_adj_median, score_median, fit_median, low_fit, school
FROM wide_profiles
JOIN cohorts USING (cohort_id)
LEFT JOIN (FROM wide_summaries WHERE kind = 'application') USING (layout, cohort_id, cas_id)
WHERE layout = 'phased' AND phase = 1
