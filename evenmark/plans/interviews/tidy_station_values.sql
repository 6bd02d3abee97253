-- uses: interview_values
SELECT cohort_id, cas_id, regexp_extract(name, '^interview_(.+)_score', 1) AS station,
       regexp_extract(name, '[0-9]+$')::INTEGER AS slot, 'score' AS metric, cell AS raw_text, number AS parsed
FROM wide_cells
WHERE layout = 'station' AND name LIKE 'interview%score%'
UNION ALL
SELECT cohort_id, cas_id, kind, slot, 'fit', remark, fit
FROM interview_values
WHERE layout = 'station' AND remark IS NOT NULL
