-- uses: wide_slots, contact_rows
WITH kept AS (
    SELECT layout, cohort_id, cas_id, cycle_year, CASE phase WHEN 2 THEN 'phase_ii' ELSE 'application' END AS kind
    FROM wide_rows JOIN cohorts USING (cohort_id)
    WHERE layout IN ('video', 'votes', 'phased')
      AND (phase != 2 OR contains(designation_0, 'Phase II') OR contains(designation_1, 'Phase II'))
), applications AS (
    SELECT cohort_id, cas_id, median(score_adj) AS app_score
    FROM (
        SELECT *, score + (median(score) OVER (PARTITION BY cohort_id)
                           - median(score) OVER (PARTITION BY cohort_id, reviewer)) / 2 AS score_adj
        FROM wide_slots JOIN kept USING (layout, cohort_id, cas_id, kind)
        WHERE score IS NOT NULL
    )
    GROUP BY ALL
), interviews AS (
    SELECT cohort_id, cas_id,
           median(CASE WHEN cycle_year >= 2025 AND regexp_matches(kind, 'case|soap')
                       THEN score * 1.15 ELSE score END) AS interview_score
    FROM wide_slots JOIN wide_rows USING (layout, cohort_id, cas_id) JOIN cohorts USING (cohort_id)
    WHERE kind != 'application'
      AND (layout = 'panel' OR layout = 'station' AND interview_leadership_score_0 IS NOT NULL)
    GROUP BY ALL
), journeys AS (
    SELECT *, app_score IS NOT NULL AND interview_score IS NOT NULL AS has_both,
           row_number() OVER (PARTITION BY cohort_id ORDER BY round(app_score, 6) DESC NULLS LAST, cas_id) AS by_app,
           row_number() OVER (
               PARTITION BY cohort_id ORDER BY round(interview_score, 6) DESC NULLS LAST, cas_id) AS by_interview
    FROM (SELECT DISTINCT cohort_id, cas_id, cycle_year FROM kept)
    LEFT JOIN contact_rows USING (cas_id, cycle_year)
    LEFT JOIN applications USING (cohort_id, cas_id)
    LEFT JOIN interviews USING (cohort_id, cas_id)
)
SELECT cohort_id, cas_id, cycle_year, school, app_score, CASE WHEN app_score IS NOT NULL THEN by_app END AS app_rank,
       interview_score, CASE WHEN interview_score IS NOT NULL THEN by_interview END AS interview_rank,
       CASE WHEN has_both THEN row_number() OVER (PARTITION BY cohort_id, has_both ORDER BY by_app)
                               - row_number() OVER (PARTITION BY cohort_id, has_both ORDER BY by_interview)
       END AS places_gained
FROM journeys
