-- uses: wide_reviews
SELECT *, row_number() OVER (PARTITION BY cohort_id, kind ORDER BY score_median, reviewer NULLS LAST) AS severity_rank
FROM (
    SELECT cohort_id, kind, reviewer, count(*) AS reviews, quantile_cont(score, 0.25) AS score_p25,
           median(score) AS score_median, quantile_cont(score, 0.75) AS score_p75, median(fit) AS fit_median,
           overall_median AS cohort_median, adjustment
    FROM wide_reviews
    WHERE layout = 'video'
    GROUP BY ALL
)
