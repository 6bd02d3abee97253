-- uses: applicant_summary_board
WITH measured AS (
    SELECT cohort_id, cas_id, kind AS measure, score AS raw, score_adj AS shown
    FROM board_reviews WHERE score IS NOT NULL
    UNION ALL
    SELECT cohort_id, cas_id, 'fit', fit, fit FROM board_reviews WHERE fit IS NOT NULL
), lines AS (
    SELECT cohort_id, measure, quantile_cont(raw, 0.25) AS line_p25, median(raw) AS line_median,
           quantile_cont(raw, 0.75) AS line_p75
    FROM measured GROUP BY ALL
)
SELECT cohort_id, cas_id, measure, sheet_rank, count(*) AS n,
       min(shown) AS box_min, quantile_cont(shown, 0.25) AS box_p25, median(shown) AS box_median,
       quantile_cont(shown, 0.75) AS box_p75, max(shown) AS box_max, line_p25, line_median, line_p75
FROM measured JOIN lines USING (cohort_id, measure) JOIN applicant_summary_board USING (cohort_id, cas_id)
GROUP BY ALL
