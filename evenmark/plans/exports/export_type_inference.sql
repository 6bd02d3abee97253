-- uses: csv_records
WITH columns AS (
    SELECT file_id, unnest(header) AS column_name, layout_id
    FROM (SELECT *, min(file_id) OVER (PARTITION BY header) AS layout_id FROM csv_headers WHERE readable)
), cells AS (
    SELECT *
    FROM (
        SELECT file_id, record_no, unnest(header) AS column_name, unnest(fields) AS cell
        FROM csv_records WHERE status = 'accepted'
    )
    WHERE cell NOT IN ('', 'NA')
), tried AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS width, unnest(['boolean', 'integer', 'decimal', 'date', 'text']) AS type,
           unnest([
               cell IN ('T', 'F', 'TRUE', 'FALSE', 'True', 'False', 'true', 'false'),
               regexp_full_match(cell, '[-+]?[0-9]{1,18}'),
               regexp_full_match(cell, '[-+]?[0-9]+(\.[0-9]+)?'),
               regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001'
                   AND try_cast(cell AS DATE) IS NOT NULL,
               true
           ]) AS fits
    FROM columns LEFT JOIN cells USING (file_id, column_name)
), counted AS (
    SELECT file_id, column_name, layout_id, width, type, count(cell) AS filled,
           count(cell) FILTER (NOT fits) AS misfits, arg_min(cell, record_no) FILTER (NOT fits) AS first_misfit
    FROM tried
    GROUP BY ALL
), judged AS (
    SELECT *, sum(misfits) OVER (PARTITION BY layout_id, column_name, type) = 0 AS fits_layout,
           misfits < filled
               AND width < min(width) FILTER (misfits = 0) OVER (PARTITION BY file_id, column_name) AS is_near
    FROM counted
)
SELECT file_id, column_name, layout_id, arg_min(type, width) FILTER (misfits = 0) AS file_type,
       arg_min(type, width) FILTER (fits_layout) AS layout_type, filled,
       first(type ORDER BY misfits, width) FILTER (is_near) AS near_type, min(misfits) FILTER (is_near) AS blockers,
       first(first_misfit ORDER BY misfits, width) FILTER (is_near) AS first_blocker
FROM judged
GROUP BY file_id, column_name, layout_id, filled
