SELECT a.entry_id AS assign_id, a.cohort_id, a.reviewer_id, s.entry_id AS submit_id,
       (epoch_us(s.entered_at) - epoch_us(a.entered_at)) // 1000000 AS turnaround_seconds,
       s.entry_id IS NULL AS overdue
FROM score_entries a
LEFT JOIN (FROM score_entries WHERE entry_type = 'submit') s
    ON s.cohort_id = a.cohort_id AND s.cas_id = a.cas_id AND s.stage = a.stage AND s.slot = a.slot
   AND s.reviewer_id = a.reviewer_id AND s.entered_at BETWEEN a.entered_at AND a.entered_at + INTERVAL 14 DAY
WHERE a.entry_type = 'assign'
QUALIFY row_number() OVER (PARTITION BY a.entry_id ORDER BY s.entered_at, s.entry_id) = 1
