-- uses: csv_cells
WITH slots AS (
    SELECT cohort_id, cas_id, CASE part.phase WHEN '' THEN 'application' ELSE 'phase_ii' END AS kind,
           part.slot::INTEGER AS slot, max(cell) FILTER (part.field = 'reviewer') AS reviewer,
           max(number) FILTER (part.field = 'score') AS score,
           max(nullif(regexp_extract(cell, '[0-9]'), '')) FILTER (part.field = 'remark')::DOUBLE AS fit
    FROM (
        SELECT * EXCLUDE (kind),
               regexp_extract(name, '^assignments?_application_scoring_(phase_ii_|)([a-z]+)_([0-9]+)$',
                              ['phase', 'field', 'slot']) AS part
        FROM csv_cells
        WHERE is_current AND kind = 'application'
    )
    WHERE part.slot != ''
    GROUP BY ALL
)
SELECT *, score + (median(score) OVER (PARTITION BY cohort_id, kind)
                   - median(score) OVER (PARTITION BY cohort_id, kind, reviewer)) / 2 AS score_adj
FROM slots
WHERE score IS NOT NULL
