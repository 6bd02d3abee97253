-- uses: feed_slots
SELECT cohort_id, cas_id, stage, slot, entry_id, entry_type, reviewer_id, score, fit, entered_at
FROM feed_slots
WHERE entry_type != 'retract'
