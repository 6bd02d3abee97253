-- uses: feed_reviews
SELECT cohort_id, stage, reviewer_id, count(*) AS reviews, reviewer_median, cohort_median,
       (cohort_median - reviewer_median) / 2 AS adjustment
FROM feed_reviews
GROUP BY ALL
