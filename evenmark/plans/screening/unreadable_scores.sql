-- uses: wide_slots
SELECT layout, cohort_id, cas_id, kind, slot, reviewer, score_text AS raw_text
FROM wide_slots
WHERE score_text IS NOT NULL AND score IS NULL
