-- Every cell of an accepted record, filled or not.
-- uses: csv_records
SELECT *, CASE WHEN regexp_full_match(cell, '[-+]?[0-9]+(\.[0-9]+)?') THEN cell::DOUBLE END AS number
FROM (
    SELECT file_id, cohort_id, kind, exported_at, is_current, cas_id,
           unnest(header) AS name, unnest(list_transform(fields, lambda f: nullif(nullif(f, ''), 'NA'))) AS cell
    FROM csv_records
    WHERE status = 'accepted'
)
