-- Every standing review of the feed, adjusted within its cohort and stage.
-- uses: feed_slots
SELECT *,
       median(score) OVER (PARTITION BY cohort_id, stage) AS cohort_median,
       median(score) OVER (PARTITION BY cohort_id, stage, reviewer_id) AS reviewer_median,
       score + (cohort_median - reviewer_median) / 2 AS score_adj
FROM feed_slots
WHERE is_review
