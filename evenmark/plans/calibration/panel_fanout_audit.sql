-- uses: tidy_panel_scores, interviewer_adjustments, panel_values
WITH mixed AS (
    SELECT cohort_id, cas_id, scores.panel, count(DISTINCT slot) AS reviews, count(*) AS fanout_values,
           median(score + adjustment) AS value
    FROM tidy_panel_scores scores JOIN interviewer_adjustments USING (cohort_id, interviewer)
    GROUP BY ALL
)
SELECT cohort_id, cas_id, sum(reviews)::BIGINT AS reviews, sum(fanout_values)::BIGINT AS fanout_values,
       total, sum(value) AS total_fanout
FROM mixed JOIN panel_values USING (cohort_id, cas_id)
GROUP BY ALL
