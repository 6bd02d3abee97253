WITH submits AS (
    SELECT *, lag(entered_at) OVER (PARTITION BY reviewer_id ORDER BY entered_at, entry_id) AS earlier
    FROM (SELECT DISTINCT * FROM score_entries WHERE entry_type = 'submit' AND reviewer_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (entered_at > earlier + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY reviewer_id ORDER BY entered_at, entry_id) AS sitting
    FROM submits
)
SELECT reviewer_id, min(entered_at) AS started_at, max(entered_at) AS ended_at, count(*) AS submits,
       count(DISTINCT (cohort_id, cas_id)) AS candidates
FROM numbered
GROUP BY reviewer_id, sitting
