SELECT cohort_id, stage, entered_at::DATE AS entry_day,
       count(*) FILTER (entry_type = 'assign') AS assigned,
       count(*) FILTER (entry_type = 'submit') AS submitted,
       count(*) FILTER (entry_type = 'retract') AS retracted,
       count(*) FILTER (received_at > entered_at + INTERVAL 24 HOUR) AS late_entries
FROM (SELECT DISTINCT * FROM score_entries)
GROUP BY ALL
