-- uses: wide_reviews
SELECT cohort_id, cas_id, kind, slot, reviewer, score, fit FROM wide_reviews WHERE layout = 'video'
