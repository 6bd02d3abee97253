-- Every school and interest after each set of rewrite rules.
-- uses: wide_choices, contact_rows
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (PARTITION BY rule_set ORDER BY step_no) - 1 AS applied FROM label_rules
), steps AS (
    SELECT unnest(['school', 'school_short', 'interest']) AS rule_set, label, 0 AS applied, label AS rewritten
    FROM (
        SELECT school AS label FROM wide_profiles WHERE layout = 'panel'
        UNION SELECT school FROM contact_rows
        UNION SELECT interest FROM wide_choices
    )
    UNION ALL
    SELECT rule_set, label, steps.applied + 1,
           regexp_replace(rewritten, find_regex, replace(replacement, '\', '\\'), 'g')
    FROM steps JOIN rules USING (rule_set, applied)
)
SELECT rule_set, label, arg_max(rewritten, applied) AS rewritten FROM steps GROUP BY ALL
