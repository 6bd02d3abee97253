-- The deciding entry of every slot in the feed.
SELECT *, coalesce(entry_type = 'submit' AND score BETWEEN 0 AND 45, false) AS is_review
FROM score_entries
QUALIFY row_number() OVER (PARTITION BY cohort_id, cas_id, stage, slot ORDER BY entered_at DESC, entry_id DESC) = 1
