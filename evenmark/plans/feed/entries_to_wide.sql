WITH slots AS (
    SELECT cohort_id, cas_id, slot, count(DISTINCT reviewer_id) > 1 AS in_conflict,
           CASE WHEN NOT in_conflict THEN slot END AS shown,
           last(reviewer_id ORDER BY entered_at, entry_id) AS reviewer,
           last(score ORDER BY entered_at, entry_id) AS score,
           last(fit ORDER BY entered_at, entry_id) AS fit
    FROM score_entries
    WHERE stage = 'application' AND entry_type = 'submit'
    GROUP BY cohort_id, cas_id, slot
)
SELECT cohort_id, cas_id,
       max(COLUMNS(['reviewer', 'score', 'fit'])) FILTER (shown = 0) AS '\0_0',
       max(COLUMNS(['reviewer', 'score', 'fit'])) FILTER (shown = 1) AS '\0_1',
       max(COLUMNS(['reviewer', 'score', 'fit'])) FILTER (shown = 2) AS '\0_2',
       count(*) FILTER (in_conflict AND slot BETWEEN 0 AND 2) AS conflicts,
       count(*) FILTER (slot NOT BETWEEN 0 AND 2) AS extra_slots
FROM slots
GROUP BY cohort_id, cas_id
