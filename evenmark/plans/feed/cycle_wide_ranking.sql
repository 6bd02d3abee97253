-- uses: feed_reviews
SELECT cycle_year, cas_id, count(DISTINCT cohort_id) AS cohort_count, count(*) AS reviews,
       median(score_adj) AS pooled_score,
       rank() OVER (PARTITION BY cycle_year ORDER BY pooled_score DESC) AS year_rank,
       (rank() OVER (PARTITION BY cycle_year ORDER BY pooled_score) - 1)
           / count(*) OVER (PARTITION BY cycle_year) AS share_below
FROM feed_reviews JOIN cohorts USING (cohort_id)
WHERE stage = 'application'
GROUP BY cycle_year, cas_id
