-- uses: interview_values
SELECT cohort_id, cas_id,
       row_number() OVER (PARTITION BY cohort_id
           ORDER BY interview_median DESC NULLS LAST, fit_median DESC NULLS LAST, cas_id) AS sheet_rank,
       * EXCLUDE (cohort_id, cas_id)
FROM (
    SELECT cohort_id, cas_id, first_name, last_name,
           median(score) FILTER (on_site) AS interview_median,
           sum(score) FILTER (on_site) AS interview_total,
           nullif(count(score) FILTER (on_site), 0) AS num_interview_scores,
           median(fit) FILTER (on_site) AS fit_median,
           sum((fit <= 2)::INTEGER) FILTER (on_site)::BIGINT AS num_low_fit,
           median(score) FILTER (kind = 'leadership') AS leadership,
           median(score) FILTER (kind = 'preceptor') AS preceptor,
           median(score) FILTER (kind = 'mmi') AS mmi,
           median(score) FILTER (kind = 'residents') AS residents,
           median(score) FILTER (kind = 'admin') AS admin,
           median(score) FILTER (NOT on_site) AS application_median
    FROM wide_rows LEFT JOIN interview_values USING (layout, cohort_id, cas_id)
    WHERE layout = 'panel'
    GROUP BY ALL
)
