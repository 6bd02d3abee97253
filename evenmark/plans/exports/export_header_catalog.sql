-- uses: csv_headers
WITH names AS (
    SELECT kind, column_name, count(DISTINCT file_id) AS files,
           regexp_extract(column_name, '(?s)^(.*)_[0-9]+$', 1) AS stem,
           CASE WHEN regexp_matches(stem, '^assignments?_application_scoring_') THEN 'application'
                WHEN starts_with(stem, 'reference_overall_') THEN 'reference'
                WHEN regexp_full_match(stem, '(?s)interview_.+_[^_]+') THEN 'interview'
                ELSE 'profile'
           END AS block
    FROM (SELECT kind, file_id, unnest(header) AS column_name FROM csv_headers)
    GROUP BY kind, column_name
)
SELECT kind, column_name, block,
       CASE block WHEN 'interview' THEN array_to_string(string_split(stem, '_')[2:-2], '_') END AS station,
       CASE block WHEN 'application' THEN replace(regexp_replace(stem, '^.*?_scoring_', ''), 'phase_ii_', '')
                  WHEN 'reference' THEN stem[length('reference_overall_') + 1:]
                  WHEN 'interview' THEN string_split(stem, '_')[-1]
                  ELSE column_name
       END AS field,
       CASE WHEN block != 'profile' THEN try_cast(string_split(column_name, '_')[-1] AS INTEGER) END AS slot,
       files
FROM names
