WITH firsts AS (
    SELECT *
    FROM score_entries
    WHERE entry_type = 'submit' AND reviewer_id IS NOT NULL AND fit <= 2
    QUALIFY row_number() OVER (PARTITION BY cohort_id, cas_id, reviewer_id ORDER BY entered_at, entry_id) = 1
)
SELECT cohort_id, cas_id, lag(reviewer_id) OVER w AS first_reviewer, reviewer_id AS second_reviewer,
       entered_at AS alert_at, count(*) OVER (PARTITION BY cohort_id, cas_id) AS low_reviewers
FROM firsts
WINDOW w AS (PARTITION BY cohort_id, cas_id ORDER BY entered_at, entry_id)
QUALIFY row_number() OVER w = 2
