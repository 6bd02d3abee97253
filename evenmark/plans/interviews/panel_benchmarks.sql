-- uses: panel_report_chart
SELECT cohort_id, measure, count(bar_value) AS n,
       quantile_cont(bar_value, 0.25) FILTER (measure != 'fit') AS p25,
       median(bar_value) AS p50,
       quantile_cont(bar_value, 0.75) FILTER (measure != 'fit') AS p75
FROM panel_report_chart
GROUP BY ALL
