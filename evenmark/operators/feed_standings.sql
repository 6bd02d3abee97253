-- Each candidate's application standing in the feed, with their rank and the cohort's interview cut.
-- uses: feed_reviews
SELECT *, min(standing) FILTER (sheet_rank <= 28) OVER (PARTITION BY cohort_id) AS cut_score
FROM (
    SELECT cohort_id, cas_id, count(*) AS reviews, median(score_adj) AS standing, median(score) AS score_median,
           row_number() OVER (PARTITION BY cohort_id ORDER BY standing DESC, cas_id) AS sheet_rank
    FROM feed_reviews
    WHERE stage = 'application'
    GROUP BY cohort_id, cas_id
)
