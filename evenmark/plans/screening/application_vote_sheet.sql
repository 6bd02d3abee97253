-- uses: wide_profiles, wide_summaries
SELECT cohort_id, cas_id,
       row_number() OVER (PARTITION BY cohort_id ORDER BY score_adj_median DESC NULLS LAST, cas_id) AS sheet_rank,
       first_name, last_name, score_adj_median, score_median, fit_median, low_fit,
       onsite_yes, onsite_no, video_first, school, gpa, interest_1, interest_2, interest_3, in_house_rec
FROM wide_profiles LEFT JOIN wide_summaries USING (layout, cohort_id, cas_id)
WHERE layout = 'votes'
