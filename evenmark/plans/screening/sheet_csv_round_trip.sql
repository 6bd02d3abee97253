-- uses: wide_cells
SELECT cohort_id, cas_id, first_name, last_name,
       count(cell)::INTEGER AS filled_cells,
       coalesce(sum(length(cell)), 0)::BIGINT AS cell_chars,
       string_agg(cell, '|' ORDER BY name[-1], list_position(['no', 'yes', 'video'], split_part(name, '_', 2)))
           FILTER (name LIKE 'vote%comments%') AS all_comments
FROM wide_rows LEFT JOIN wide_cells USING (layout, cohort_id, cas_id)
WHERE layout = 'votes'
GROUP BY ALL
