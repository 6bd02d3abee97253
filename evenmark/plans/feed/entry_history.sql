WITH followed AS (
    SELECT *, lead(entered_at) OVER w AS valid_to, lead(entry_type) OVER w AS ended_by
    FROM (SELECT DISTINCT * FROM score_entries)
    WINDOW w AS (PARTITION BY cohort_id, cas_id, stage, slot ORDER BY entered_at, entry_id)
)
SELECT entry_id, cohort_id, cas_id, stage, slot, row_number() OVER submits::INTEGER AS version_no,
       reviewer_id, score, score - lag(score) OVER submits AS score_change,
       entered_at AS valid_from, valid_to, ended_by
FROM followed
WHERE entry_type = 'submit'
WINDOW submits AS (PARTITION BY cohort_id, cas_id, stage, slot ORDER BY entered_at, entry_id)
