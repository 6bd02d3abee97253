-- All wide exports with cleaned cells, one row per layout and candidate.
SELECT DISTINCT layout, cohort_id, cas_id,
       nullif(nullif(trim(COLUMNS(* EXCLUDE (layout, cohort_id, cas_id)), ' '), ''), 'NA') AS '\0'
FROM (
    SELECT 'video' AS layout, * FROM app_exports_video
    UNION ALL BY NAME SELECT 'votes' AS layout, * FROM app_exports_votes
    UNION ALL BY NAME SELECT 'phased' AS layout, * FROM app_exports_phased
    UNION ALL BY NAME SELECT 'panel' AS layout, * FROM panel_exports
    UNION ALL BY NAME SELECT 'station' AS layout, * FROM station_exports
)
