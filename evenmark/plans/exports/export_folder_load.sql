-- uses: csv_cells
SELECT file_id, name AS column_name,
       CASE WHEN name = 'cas_id' THEN 'bigint'
            WHEN regexp_matches(name, 'gpa|_score_[0-9]+$') THEN 'double' ELSE 'string' END AS column_type,
       CASE WHEN column_type = 'double' THEN count(number) ELSE count(cell) END AS filled,
       count(cell) - filled AS unparsed, count(cas_id) - count(cell) AS missing,
       CASE WHEN column_type = 'double' THEN min(number) END AS min_value,
       CASE WHEN column_type = 'double' THEN max(number) END AS max_value,
       CASE WHEN column_type = 'string' THEN max(length(cell))::INTEGER END AS max_chars
FROM (SELECT file_id, unnest(header) AS name FROM csv_headers WHERE readable) LEFT JOIN csv_cells USING (file_id, name)
GROUP BY file_id, name
