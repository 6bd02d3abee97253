-- Places are given out one by one, each to the best rank whose person and cohort are still free.
-- uses: feed_standings
WITH RECURSIVE sheets AS MATERIALIZED (
    SELECT cohort_id, cas_id, cycle_year, sheet_rank FROM feed_standings JOIN cohorts USING (cohort_id)
), given (cycle_year, people, places) AS (
    SELECT DISTINCT cycle_year, []::BIGINT[], []::BIGINT[] FROM sheets
    UNION ALL
    SELECT cycle_year, list_append(any_value(people), arg_min(cas_id, (sheet_rank, cohort_id))),
           list_append(any_value(places), arg_min(cohort_id, (sheet_rank, cohort_id)))
    FROM given JOIN sheets USING (cycle_year)
    WHERE NOT list_contains(people, cas_id) AND len(list_filter(places, lambda place: place = cohort_id)) < 28
    GROUP BY cycle_year
), placed AS (
    SELECT cycle_year, people[-1] AS cas_id, places[-1] AS placed_cohort_id FROM given
)
SELECT sheets.*, cohort_id IS NOT DISTINCT FROM placed_cohort_id AS placed, placed_cohort_id,
       CASE WHEN placed_cohort_id IS NULL
            THEN row_number() OVER (PARTITION BY cohort_id, placed_cohort_id ORDER BY sheet_rank) END AS waiting_no
FROM sheets LEFT JOIN placed USING (cycle_year, cas_id)
