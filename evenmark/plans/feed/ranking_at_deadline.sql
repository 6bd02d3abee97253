-- uses: feed_standings
WITH known AS (
    SELECT *
    FROM score_entries JOIN cohorts USING (cohort_id)
    WHERE stage = 'application' AND received_at <= review_deadline
    QUALIFY row_number() OVER (PARTITION BY cohort_id, cas_id, slot ORDER BY entered_at DESC, entry_id DESC) = 1
), adjusted AS (
    SELECT *, score + (median(score) OVER (PARTITION BY cohort_id)
                       - median(score) OVER (PARTITION BY cohort_id, reviewer_id)) / 2 AS score_adj
    FROM known
    WHERE entry_type = 'submit' AND score BETWEEN 0 AND 45
), at_deadline AS (
    SELECT cohort_id, cas_id, median(score_adj) AS deadline_score,
           row_number() OVER (PARTITION BY cohort_id ORDER BY deadline_score DESC, cas_id) AS deadline_rank
    FROM adjusted
    GROUP BY cohort_id, cas_id
)
SELECT cohort_id, cas_id, deadline_score, deadline_rank, standing AS final_score, sheet_rank AS final_rank,
       coalesce(deadline_rank <= 28, false) != coalesce(sheet_rank <= 28, false) AS crossed_cut
FROM at_deadline FULL JOIN feed_standings USING (cohort_id, cas_id)
WHERE cohort_id IN (SELECT cohort_id FROM cohorts)
