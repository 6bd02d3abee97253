-- uses: wide_reviews
WITH kept AS (
    SELECT layout, cohort_id, cas_id, first_name, last_name, custom_questions_pharmacy_school AS school
    FROM wide_rows
    WHERE contains(designation_0, 'Phase II') OR contains(designation_1, 'Phase II')
), adjusted AS (
    SELECT cohort_id, cas_id, score, fit,
           score + (median(score) OVER (PARTITION BY cohort_id)
                    - median(score) OVER (PARTITION BY cohort_id, reviewer)) / 2 AS score_adj
    FROM wide_reviews JOIN kept USING (layout, cohort_id, cas_id)
    WHERE kind = 'phase_ii'
), summary AS (
    SELECT cohort_id, cas_id, median(score_adj) AS score_adj_median, median(score) AS score_median,
           median(fit) AS fit_median, count(*) FILTER (fit <= 2) AS low_fit
    FROM adjusted GROUP BY ALL
)
SELECT cohort_id, cas_id,
       row_number() OVER (PARTITION BY cohort_id ORDER BY score_adj_median DESC NULLS LAST, cas_id) AS sheet_rank,
       first_name, last_name, score_adj_median, score_median, fit_median, low_fit, school
FROM kept LEFT JOIN summary USING (cohort_id, cas_id)
