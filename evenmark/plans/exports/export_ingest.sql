-- uses: csv_records
SELECT file_id, record_no, status, cas_id, len(fields)::INTEGER AS field_count,
       len(filled)::INTEGER AS filled_cells, length(coalesce(array_to_string(filled, ''), '')) AS cell_chars
FROM (SELECT *, list_filter(fields, lambda field: field NOT IN ('', 'NA')) AS filled FROM csv_records)
