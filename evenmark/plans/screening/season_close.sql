-- uses: wide_slots, csv_reviews, feed_slots
WITH offered AS (
    SELECT 'table' AS delivery, cohort_id, cas_id, reviewer, score, kind = 'phase_ii' AS second_phase,
           contains(designation_0, 'Phase II') OR contains(designation_1, 'Phase II') AS designated
    FROM wide_slots JOIN wide_rows USING (layout, cohort_id, cas_id)
    WHERE layout IN ('video', 'votes', 'phased') AND kind IN ('application', 'phase_ii') AND score IS NOT NULL
    UNION ALL
    SELECT 'file', cohort_id, cas_id, reviewer, score, second_phase,
           (cohort_id, cas_id) IN (SELECT (cohort_id, cas_id) FROM csv_cells
                                   WHERE is_current AND kind = 'application' AND contains(cell, 'Phase II')
                                     AND name IN ('designation_0', 'designation_1'))
    FROM csv_reviews WHERE kind = 'application'
    UNION ALL
    SELECT 'feed', cohort_id, cas_id, reviewer_id::VARCHAR, score, NULL, NULL
    FROM feed_slots WHERE is_review AND stage = 'application'
), adjusted AS (
    SELECT *, score + (median(score) OVER (PARTITION BY cohort_id)
                       - median(score) OVER (PARTITION BY cohort_id, reviewer)) / 2 AS score_adj
    FROM offered JOIN cohorts USING (cohort_id, delivery)
    WHERE delivery = 'feed' OR CASE WHEN phase = 2 THEN second_phase AND designated ELSE NOT second_phase END
), ranked AS (
    SELECT cohort_id, cas_id, cycle_year, delivery, count(*) AS reviews, median(score_adj) AS score_adj_median,
           row_number() OVER (PARTITION BY cohort_id ORDER BY median(score_adj) DESC, cas_id) AS sheet_rank
    FROM adjusted
    GROUP BY cohort_id, cas_id, cycle_year, delivery
)
SELECT *, count(*) FILTER (sheet_rank <= 28) OVER (PARTITION BY cycle_year, cas_id) AS shortlists
FROM ranked
