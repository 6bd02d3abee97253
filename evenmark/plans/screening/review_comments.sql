-- uses: wide_reviews
SELECT cohort_id, cas_id, slot, reviewer, comments_no, comments_yes, comments_video
FROM wide_reviews
WHERE layout = 'votes'
