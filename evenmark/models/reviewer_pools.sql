-- uses: feed_slots
WITH RECURSIVE marks AS (
    SELECT DISTINCT cohort_id, cas_id, reviewer_id
    FROM feed_slots WHERE is_review AND stage = 'application' AND reviewer_id IS NOT NULL
), links AS (
    SELECT DISTINCT cohort_id, a.reviewer_id, b.reviewer_id AS linked
    FROM marks a JOIN marks b USING (cohort_id, cas_id)
), reached AS (
    SELECT cohort_id, reviewer_id, reviewer_id AS origin FROM marks
    UNION
    SELECT cohort_id, linked, origin FROM reached JOIN links USING (cohort_id, reviewer_id) WHERE origin < linked
), members AS (
    SELECT cohort_id, reviewer_id, min(origin) AS pool_id FROM reached GROUP BY ALL
), pools AS (
    SELECT cohort_id, pool_id, count(DISTINCT reviewer_id) AS pool_reviewers,
           count(DISTINCT cas_id) AS pool_candidates, count(*) OVER (PARTITION BY cohort_id) AS cohort_pools
    FROM members JOIN marks USING (cohort_id, reviewer_id)
    GROUP BY cohort_id, pool_id
)
SELECT * FROM members JOIN pools USING (cohort_id, pool_id)
