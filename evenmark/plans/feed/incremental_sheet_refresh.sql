-- uses: feed_standings
SELECT cohort_id, cas_id, sheet_rank, reviews, standing AS score_adj_median, score_median, refreshed_month
FROM feed_standings
JOIN (
    SELECT cohort_id, date_trunc('month', max(received_at))::DATE AS refreshed_month
    FROM score_entries WHERE stage = 'application' GROUP BY ALL
) USING (cohort_id)
