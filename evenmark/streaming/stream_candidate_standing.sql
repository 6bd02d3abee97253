-- uses: feed_slots
SELECT cohort_id, cas_id,
       count(*) FILTER (entry_type = 'assign') AS open_slots,
       count(*) FILTER (is_review) AS reviews,
       count(*) FILTER (is_review AND fit <= 2) AS low_fit,
       median(score) FILTER (is_review AND stage = 'application') AS application_median,
       sum(score) FILTER (is_review AND stage IN ('leadership', 'preceptor', 'mmi', 'residents')) AS interview_total
FROM feed_slots
GROUP BY ALL
