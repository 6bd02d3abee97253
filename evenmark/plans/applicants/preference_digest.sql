-- uses: rewritten_labels
SELECT cohort_id, cas_id, string_agg(rewritten, ', ' ORDER BY preference DESC) AS interests
FROM wide_choices JOIN rewritten_labels ON label = interest AND rule_set = 'interest'
WHERE layout = 'panel'
GROUP BY ALL
