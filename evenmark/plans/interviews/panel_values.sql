-- Each invited candidate's adjusted panel values, total, fit and rank.
-- uses: wide_reviews
SELECT *, list_sum([leadership, preceptor, mmi, residents, admin]) AS total,
       row_number() OVER (PARTITION BY cohort_id
           ORDER BY total DESC NULLS LAST, fit DESC NULLS LAST, cas_id) AS sheet_rank
FROM (
    SELECT cohort_id, cas_id, coalesce(last_name, 'NA') || ', ' || coalesce(first_name, 'NA') AS full_name,
           median(score_adj) FILTER (kind = 'leadership') AS leadership,
           median(score_adj) FILTER (kind = 'preceptor') AS preceptor,
           median(score_adj) FILTER (kind = 'mmi') AS mmi,
           median(score_adj) FILTER (kind = 'residents') AS residents,
           median(score_adj) FILTER (kind = 'admin') AS admin,
           median(score_adj) FILTER (kind = 'application') AS app_score,
           CASE WHEN bool_and(fit IS NOT NULL) FILTER (kind != 'application')
                THEN median(fit) FILTER (kind != 'application') END AS fit
    FROM wide_rows LEFT JOIN wide_reviews USING (layout, cohort_id, cas_id)
    WHERE layout = 'panel'
    GROUP BY ALL
)
