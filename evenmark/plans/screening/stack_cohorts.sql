-- uses: wide_reviews
SELECT CASE WHEN kind = 'phase_ii' THEN kind ELSE layout END AS layout,
       cohort_id, cas_id, slot, program_id, cycle_year, reviewer, score, score_adj, fit,
       vote_yes AS interview_vote
FROM wide_reviews LEFT JOIN cohorts USING (cohort_id)
WHERE wide_reviews.layout IN ('video', 'votes', 'phased') AND kind != 'video'
