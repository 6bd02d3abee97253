-- uses: csv_cells
WITH counts AS (
    SELECT file_id, count(record_no) AS records, count(*) FILTER (status = 'ragged') AS ragged,
           count(*) FILTER (status = 'bad_id') AS bad_ids, count(*) FILTER (status = 'duplicate') AS duplicates
    FROM csv_headers LEFT JOIN csv_records USING (file_id)
    WHERE csv_headers.readable
    GROUP BY ALL
), scores AS (
    SELECT file_id, count(cell) FILTER (regexp_matches(name, '_score_[0-9]+$') AND number IS NULL) AS bad_scores
    FROM counts LEFT JOIN csv_cells USING (file_id)
    GROUP BY ALL
)
SELECT file_id, cohort_id,
       CASE WHEN header IS NULL THEN 'empty'
            WHEN NOT list_contains(header, 'cas_id') THEN 'no_id_column'
            WHEN NOT readable THEN 'repeated_column'
            WHEN records = 0 THEN 'no_records'
            WHEN greatest(ragged, bad_ids, duplicates, bad_scores) > 0 THEN 'has_faults'
            ELSE 'ok'
       END AS verdict,
       records, ragged, bad_ids, duplicates, bad_scores
FROM csv_headers LEFT JOIN counts USING (file_id) LEFT JOIN scores USING (file_id)
