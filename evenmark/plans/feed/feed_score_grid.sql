-- uses: feed_slots
WITH scores AS (
    SELECT cohort_id, cas_id, stage || '_' || slot AS label, score FROM feed_slots WHERE is_review
), chosen AS (
    SELECT list(label ORDER BY uses DESC, label)[:12] AS column_labels
    FROM (SELECT label, count(*) AS uses FROM scores GROUP BY label)
), candidates AS (
    SELECT cohort_id, cas_id, list(label ORDER BY label) AS labels, list(score ORDER BY label) AS own
    FROM scores
    GROUP BY ALL
)
SELECT cohort_id, cas_id, column_labels, [own[list_position(labels, x)] FOR x IN column_labels] AS column_scores,
       [x FOR x IN labels IF NOT list_contains(column_labels, x)] AS other_labels,
       [own[list_position(labels, x)] FOR x IN labels IF NOT list_contains(column_labels, x)] AS other_scores
FROM candidates, chosen
