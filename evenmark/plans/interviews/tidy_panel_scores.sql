-- uses: wide_reviews
SELECT cohort_id, cas_id, kind AS panel, slot, reviewer AS interviewer, score, fit
FROM wide_reviews
WHERE layout = 'panel' AND kind != 'application'
