-- uses: panel_values
SELECT cohort_id, cas_id, measure, measure_position, full_name,
       count(*) OVER bars + 1 - sheet_rank AS name_position, bar_value, median(bar_value) OVER bars AS median_line
FROM (
    SELECT *, unnest(['total', 'fit', 'leadership', 'preceptor', 'mmi', 'residents', 'admin']) AS measure,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS measure_position,
           unnest([total, fit, leadership, preceptor, mmi, residents, admin]) AS bar_value
    FROM panel_values
)
WINDOW bars AS (PARTITION BY cohort_id, measure)
