WITH people AS (
    SELECT DISTINCT cas_id, cycle_year, [nullif(nullif(trim(v, ' '), ''), 'NA')
                                         FOR v IN [first_name, last_name, pharmacy_school_name_0]] AS known
    FROM contacts
), entered AS (
    SELECT row_id, cycle_year, [nullif(nullif(trim(v, ' '), ''), 'NA')
                                FOR v IN [first_name, last_name, pharmacy_school]] AS given
    FROM phase_two_scores JOIN cohorts USING (cohort_id)
), best AS (
    SELECT row_id, cas_id, len([i FOR i IN [1, 2, 3] IF given[i] = known[i]])::INTEGER AS equal_fields
    FROM entered JOIN people USING (cycle_year)
    WHERE equal_fields >= 2 AND len([i FOR i IN [1, 2, 3] IF given[i] != known[i]]) = 0
    QUALIFY equal_fields = max(equal_fields) OVER (PARTITION BY row_id)
), linked AS (
    SELECT row_id, cohort_id, CASE WHEN count(best.cas_id) = 1 THEN min(best.cas_id) END AS cas_id,
           count(best.cas_id) AS matches, max(equal_fields) AS equal_fields
    FROM phase_two_scores LEFT JOIN best USING (row_id)
    GROUP BY row_id, cohort_id
)
SELECT *, CASE WHEN cas_id IS NOT NULL
               THEN nullif(min(row_id) OVER (PARTITION BY cohort_id, cas_id), row_id) END AS duplicate_of
FROM linked
