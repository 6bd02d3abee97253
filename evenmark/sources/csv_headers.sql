-- Every export file with its header, whether it is readable, and whether it is the current one.
-- uses: csv_lines
SELECT *, readable AND row_number() OVER (
           PARTITION BY cohort_id, kind, readable ORDER BY exported_at DESC, file_id DESC) = 1 AS is_current
FROM (
    SELECT file_id, cohort_id, kind, exported_at, list_transform(fields, lambda name: lower(name)) AS header,
           coalesce(list_contains(header, 'cas_id') AND list_unique(header) = len(header), false) AS readable
    FROM export_files LEFT JOIN (FROM csv_lines WHERE record_no = 0) USING (file_id)
)
