-- uses: wide_reviews
SELECT cohort_id, cas_id,
       quantile_cont(score, 0.25) AS score_p25,
       median(score) AS score_median,
       quantile_cont(score, 0.75) AS score_p75,
       quantile_cont(score_adj, 0.25) AS score_adj_p25,
       median(score_adj) AS score_adj_median,
       quantile_cont(score_adj, 0.75) AS score_adj_p75,
       quantile_cont(fit, 0.25) AS fit_p25,
       median(fit) AS fit_median,
       quantile_cont(fit, 0.75) AS fit_p75,
       CASE WHEN count(fit) = count(*) THEN median(fit) END AS fit_median_strict,
       count(*) FILTER (fit <= 2) AS low_fit,
       CASE WHEN count(fit) = count(*) THEN count(*) FILTER (fit <= 2) END AS low_fit_strict
FROM wide_reviews
WHERE layout = 'video' AND kind = 'application'
GROUP BY ALL
