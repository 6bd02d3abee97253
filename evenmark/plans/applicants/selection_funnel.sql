-- uses: wide_slots
WITH reached AS (
    SELECT cohort_id, cas_id,
           bool_or(layout NOT IN ('panel', 'station')) AS has_applied,
           bool_or(layout NOT IN ('panel', 'station') AND kind != 'video' AND score IS NOT NULL) AS was_reviewed,
           bool_or(layout IN ('panel', 'station') AND kind != 'application' AND score IS NOT NULL) AS was_seen
    FROM wide_rows LEFT JOIN wide_slots USING (layout, cohort_id, cas_id)
    GROUP BY ALL
)
SELECT cycle_year, program_id, count(*) AS applied, count(DISTINCT cas_id) AS people,
       count(*) FILTER (was_reviewed) AS reviewed, count(*) FILTER (was_seen) AS interviewed,
       interviewed / applied AS interview_rate
FROM reached JOIN cohorts USING (cohort_id)
WHERE has_applied
GROUP BY ROLLUP (cycle_year, program_id)
HAVING applied > 0
