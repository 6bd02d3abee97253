SELECT *
FROM (
    SELECT DISTINCT entry_id, cohort_id, concat_ws(',',
        CASE WHEN cohort_id NOT IN (SELECT cohort_id FROM cohorts) THEN 'unknown_cohort' END,
        CASE WHEN top IS NULL THEN 'unknown_stage' END,
        CASE WHEN entry_type NOT IN ('assign', 'submit', 'retract') THEN 'unknown_type' END,
        CASE WHEN reviewer_id IS NULL THEN 'no_reviewer' END,
        CASE WHEN entry_type = 'submit' AND score IS NULL THEN 'no_score' END,
        CASE WHEN entry_type = 'submit' AND top IS NOT NULL AND (isnan(score) OR score < 0 OR score > top)
             THEN 'score_range' END,
        CASE WHEN fit < 0 OR fit > 8 THEN 'fit_range' END,
        CASE WHEN entered_at > received_at THEN 'clock' END) AS reasons
    FROM score_entries
    LEFT JOIN (
        VALUES ('application', 45), ('leadership', 35), ('preceptor', 35), ('mmi', 14), ('residents', 28)
    ) limits(stage, top) USING (stage)
)
WHERE reasons != ''
