-- Every data record of a readable export file with its status.
-- uses: csv_headers
SELECT *,
       CASE WHEN len(fields) != len(header) THEN 'ragged'
            WHEN cas_id IS NULL THEN 'bad_id'
            WHEN record_no > min(record_no) OVER (PARTITION BY file_id, cas_id) THEN 'duplicate'
            ELSE 'accepted'
       END AS status
FROM (
    SELECT *, fields[list_position(header, 'cas_id')] AS id_cell,
           CASE WHEN len(fields) = len(header) AND id_cell SIMILAR TO '[0-9]{1,18}'
                THEN id_cell::BIGINT END AS cas_id
    FROM csv_headers JOIN csv_lines USING (file_id)
    WHERE readable AND record_no > 0
)
