-- uses: wide_cells
SELECT layout, cohort_id, cas_id, regexp_extract(name, '[0-9]+$')::INTEGER AS slot,
       max(cell) FILTER (name LIKE '%rating%') AS rating, max(cell) FILTER (name LIKE '%comments%') AS comments
FROM wide_cells
WHERE name LIKE 'reference_overall%'
GROUP BY ALL
HAVING rating IS NOT NULL
