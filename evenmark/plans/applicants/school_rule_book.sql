-- A mended word is official and so never mended again, which lets the typo rules be stated word by word.
-- uses: wide_profiles, contact_rows
WITH RECURSIVE names AS (
    SELECT * EXCLUDE (school), regexp_replace(
               translate(school, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' +', ' ', 'g') AS name
    FROM (
        SELECT cohort_id, cas_id, school, false AS is_official FROM wide_profiles WHERE layout = 'phased'
        UNION ALL SELECT DISTINCT NULL, NULL, school, true FROM contact_rows
    )
), official AS (
    SELECT DISTINCT unnest(regexp_extract_all(name, '[A-Z]+')) AS word FROM names WHERE is_official
), typos AS (
    SELECT word[:gap - 1] || word[gap + 1:] AS piece, min(word) AS meant
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS gap FROM official WHERE length(word) >= 6)
    WHERE piece NOT IN (FROM official)
    GROUP BY piece
), rules AS (
    SELECT *, row_number() OVER (ORDER BY step_no) - 1 AS applied FROM label_rules WHERE rule_set = 'school'
), steps AS (
    SELECT name, 0 AS applied, string_agg(coalesce(meant, piece), '' ORDER BY place) AS label,
           count(DISTINCT piece) FILTER (meant IS NOT NULL) AS acted
    FROM (
        SELECT name, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT DISTINCT name, regexp_extract_all(name, '[A-Z]+|[^A-Z]+') AS pieces FROM names)
    ) LEFT JOIN typos USING (piece)
    GROUP BY name
    UNION ALL
    SELECT name, steps.applied + 1, regexp_replace(label, find_regex, replace(replacement, '\', '\\'), 'g') AS next,
           acted + (next != label)::INTEGER
    FROM steps JOIN rules USING (applied)
)
SELECT cohort_id, cas_id, name AS typed_name, arg_max(label, applied) AS school_label,
       coalesce(max(acted), 0)::INTEGER AS rules_acted
FROM names LEFT JOIN steps USING (name)
WHERE NOT is_official
GROUP BY ALL
