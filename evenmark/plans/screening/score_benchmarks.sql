-- uses: application_video_sheet
SELECT cohort_id, measure, count(*) AS n,
       quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75
FROM (
    SELECT cohort_id, kind AS measure, score AS value FROM wide_reviews WHERE layout = 'video'
    UNION ALL SELECT cohort_id, 'fit', fit FROM wide_reviews WHERE layout = 'video' AND fit IS NOT NULL
    UNION ALL SELECT cohort_id, 'total', score FROM application_video_sheet
)
GROUP BY GROUPING SETS ((cohort_id, measure), (measure))
