-- uses: interview_values
WITH weighted AS (
    SELECT cohort_id, cas_id, on_site, remark, fit,
           CASE WHEN regexp_matches(kind, 'case|soap') AND coalesce(cycle_year >= 2025, true)
                THEN score * 1.15::DOUBLE ELSE score END AS score
    FROM wide_rows JOIN interview_values USING (layout, cohort_id, cas_id) LEFT JOIN cohorts USING (cohort_id)
    WHERE layout = 'station' AND interview_leadership_score_0 IS NOT NULL
)
SELECT cohort_id, cas_id,
       row_number() OVER (PARTITION BY cohort_id
           ORDER BY round(interview_median, 6) DESC NULLS LAST, fit_median DESC NULLS LAST, cas_id) AS sheet_rank,
       * EXCLUDE (cohort_id, cas_id)
FROM (
    SELECT cohort_id, cas_id,
           median(score) FILTER (on_site) AS interview_median,
           sum(score) FILTER (on_site) AS interview_total,
           nullif(count(score) FILTER (on_site), 0) AS num_interview_scores,
           median(fit) AS fit_median,
           CASE WHEN count(remark) > 0 THEN count(*) FILTER (fit <= 2) END AS num_low_fit,
           median(score) FILTER (NOT on_site) AS application_median
    FROM weighted
    GROUP BY ALL
)
