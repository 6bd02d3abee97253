-- uses: rewritten_labels
SELECT cas_id, cycle_year, school,
       max(rewritten) FILTER (rule_set = 'school') AS school_abbrev,
       max(rewritten) FILTER (rule_set = 'school_short') AS school_short
FROM contact_rows LEFT JOIN rewritten_labels ON label = school
GROUP BY ALL
