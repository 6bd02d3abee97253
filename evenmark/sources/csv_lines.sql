-- Every record of every export file as a list of trimmed fields. Record 0 is the header.
SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no,
       list_transform(
           regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1),
           lambda field: trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
       ) AS fields
FROM (
    SELECT file_id, regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM export_files
)
