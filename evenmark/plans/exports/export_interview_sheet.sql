-- uses: csv_cells
WITH read AS (
    SELECT cohort_id, cas_id, file_id, name, cell, number, coalesce(cycle_year, 2026) AS year,
           CASE WHEN name SIMILAR TO 'interview_.+_score_[0-9]+'
                THEN number * CASE WHEN year >= 2025 AND regexp_matches(name, 'case|soap') THEN 1.15 ELSE 1 END
           END AS score,
           CASE WHEN name SIMILAR TO 'interview_.+_remarks_[0-9]+' THEN cell END AS remark,
           trim(regexp_replace(regexp_replace(remark, '- (Great|Poor) Fit', '', 'g'),
                               '(Preceptors?|Leadership|Admin|Residents|MMI 1-2|Case - (COPD|UTI)):', '', 'g'),
                ' ') AS rest,
           CASE WHEN regexp_full_match(rest, '[-+]?[0-9]+(\.[0-9]+)?') THEN rest::DOUBLE END AS fit
    FROM csv_cells LEFT JOIN cohorts USING (cohort_id)
    WHERE is_current AND kind = 'interview'
)
SELECT cohort_id, cas_id, file_id,
       row_number() OVER (PARTITION BY cohort_id ORDER BY round(median(score), 6) DESC NULLS LAST,
                          median(fit) DESC NULLS LAST, cas_id) AS sheet_rank,
       median(score) AS interview_median, sum(score) AS interview_total,
       nullif(count(score), 0) AS num_interview_scores, median(fit) AS fit_median,
       CASE WHEN count(fit) > 0 OR year >= 2024 AND count(remark) > 0
            THEN count(*) FILTER (fit <= 2) END AS num_low_fit,
       median(number) FILTER (contains(name, 'application_scoring_score')) AS application_median
FROM read
GROUP BY cohort_id, cas_id, file_id, year
HAVING year < 2024 OR count(cell) FILTER (name = 'interview_leadership_score_0') > 0
