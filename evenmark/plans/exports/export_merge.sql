-- uses: csv_cells
WITH versions AS (
    SELECT cohort_id, kind, cas_id, exported_at, file_id, is_current,
           list([name, cell] ORDER BY name) FILTER (cell IS NOT NULL) AS content
    FROM csv_cells
    GROUP BY ALL
), compared AS (
    SELECT *, lag(content) OVER (PARTITION BY cohort_id, kind, cas_id ORDER BY exported_at, file_id) AS earlier
    FROM versions
)
SELECT cohort_id, kind, cas_id,
       first(file_id ORDER BY exported_at, file_id) AS first_file_id,
       last(file_id ORDER BY exported_at, file_id) AS last_file_id,
       count(*) FILTER (content != earlier) AS updates,
       NOT bool_or(is_current) AS withdrawn
FROM compared
GROUP BY ALL
