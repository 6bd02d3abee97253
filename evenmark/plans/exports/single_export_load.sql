WITH cells AS (
    SELECT *, nullif(nullif(trim(cell, ' '), ''), 'NA') AS cleaned,
           CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                ELSE coalesce(cell, '') END AS field
    FROM (SELECT DISTINCT * FROM app_exports_votes)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (cohort_id, cas_id))))
), records AS (
    SELECT cohort_id, cas_id, 'cohort_id,cas_id,' || string_agg(name, ',') || chr(10) AS header,
           cohort_id || ',' || cas_id || ',' || string_agg(field, ',' ORDER BY name) || chr(10) AS record,
           count(cleaned)::INTEGER AS filled_cells, coalesce(sum(length(cleaned)), 0)::BIGINT AS cell_chars
    FROM cells
    GROUP BY cohort_id, cas_id
)
SELECT row_number() OVER earlier AS record_no, cohort_id, cas_id,
       (strlen(header) + coalesce(sum(strlen(record)) OVER earlier, 0))::BIGINT AS byte_offset,
       strlen(record) AS byte_length,
       (2 + coalesce(sum(len(string_split(record, chr(10))) - 1) OVER earlier, 0))::BIGINT AS first_line,
       filled_cells, cell_chars
FROM records
WINDOW earlier AS (ORDER BY cohort_id, cas_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
