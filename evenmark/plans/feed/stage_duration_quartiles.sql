SELECT stage,
       quantile_cont(first_score, 0.25) AS first_score_p25, median(first_score) AS first_score_median,
       quantile_cont(first_score, 0.75) AS first_score_p75,
       quantile_cont(last_score, 0.25) AS last_score_p25, median(last_score) AS last_score_median,
       quantile_cont(last_score, 0.75) AS last_score_p75
FROM (
    SELECT stage, min(epoch_us(entered_at)) FILTER (entry_type = 'assign') AS assigned,
           (min(epoch_us(entered_at)) FILTER (entry_type = 'submit') - assigned) / 1e6 AS first_score,
           (max(epoch_us(entered_at)) FILTER (entry_type = 'submit') - assigned) / 1e6 AS last_score
    FROM score_entries
    GROUP BY cohort_id, cas_id, stage
)
WHERE first_score IS NOT NULL
GROUP BY stage
