-- uses: wide_reviews
SELECT cohort_id, kind AS panel, reviewer AS interviewer, count(*) AS reviews,
       quantile_cont(score, 0.25) AS score_p25, median(score) AS score_median,
       quantile_cont(score, 0.75) AS score_p75, overall_median AS panel_median, adjustment
FROM wide_reviews
WHERE layout = 'panel' AND kind != 'application'
GROUP BY ALL
