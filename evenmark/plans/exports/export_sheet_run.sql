-- uses: csv_cells
WITH kept AS (
    SELECT cohort_id, cas_id, file_id
    FROM csv_cells
    WHERE is_current AND kind = 'application'
    GROUP BY ALL
    HAVING NOT bool_or(name SIMILAR TO 'assignments?_application_scoring_phase_ii_(score|remark|reviewer)_[0-9]+')
        OR bool_or(name IN ('designation_0', 'designation_1') AND contains(cell, 'Phase II'))
), slots AS (
    SELECT cohort_id, cas_id, part.phase, part.slot,
           max(number) FILTER (part.field = 'score') AS score,
           max(cell) FILTER (part.field = 'reviewer') AS reviewer,
           max(nullif(regexp_extract(cell, '[0-9]'), '')) FILTER (part.field = 'remark')::DOUBLE AS fit
    FROM (
        SELECT *, regexp_extract(name, '^assignments?_application_scoring_(phase_ii_|)([a-z]+)_([0-9]+)$',
                                 ['phase', 'field', 'slot']) AS part
        FROM csv_cells JOIN kept USING (cohort_id, cas_id, file_id)
    )
    GROUP BY ALL
), adjusted AS (
    SELECT *, score + (median(score) OVER (PARTITION BY cohort_id)
                       - median(score) OVER (PARTITION BY cohort_id, reviewer)) / 2 AS score_adj
    FROM slots
    WHERE score IS NOT NULL
)
SELECT cohort_id, cas_id, file_id,
       row_number() OVER (PARTITION BY cohort_id ORDER BY median(score_adj) DESC NULLS LAST, cas_id) AS sheet_rank,
       count(score) AS reviews, median(score_adj) AS score_adj_median, median(score) AS score_median,
       median(fit) AS fit_median
FROM kept LEFT JOIN adjusted USING (cohort_id, cas_id)
GROUP BY cohort_id, cas_id, file_id
