-- uses: panel_values
WITH fits AS (
    SELECT cohort_id, cas_id, CASE WHEN count(fit) = count(*) THEN median(fit) END AS fit_median,
           list(fit ORDER BY fit) FILTER (fit IS NOT NULL) AS fit_values
    FROM wide_reviews
    WHERE layout = 'panel' AND kind NOT IN ('application', 'admin')
    GROUP BY ALL
), board AS (
    SELECT * REPLACE (list_sum([leadership, preceptor, mmi, residents]) AS total, fit_median AS fit)
    FROM panel_values LEFT JOIN fits USING (cohort_id, cas_id)
)
SELECT cohort_id, cas_id,
       row_number() OVER (w ORDER BY total DESC NULLS LAST, fit DESC NULLS LAST, cas_id) AS sheet_rank,
       fit, coalesce(fit_values, []) AS fit_values,
       if(total IS NULL, NULL, [median(total) OVER w, total, 112]) AS bullet_total,
       if(leadership IS NULL, NULL, [median(leadership) OVER w, leadership, 35]) AS bullet_leadership,
       if(preceptor IS NULL, NULL, [median(preceptor) OVER w, preceptor, 35]) AS bullet_preceptor,
       if(mmi IS NULL, NULL, [median(mmi) OVER w, mmi, 14]) AS bullet_mmi,
       if(residents IS NULL, NULL, [median(residents) OVER w, residents, 28]) AS bullet_residents,
       if(app_score IS NULL, NULL, [median(app_score) OVER w, app_score, 45]) AS bullet_app
FROM board
WINDOW w AS (PARTITION BY cohort_id)
