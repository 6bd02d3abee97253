-- uses: feed_slots
WITH marks AS (
    SELECT cohort_id, stage, cas_id, reviewer_id, avg(score) AS mark FROM feed_slots WHERE is_review GROUP BY ALL
)
SELECT cohort_id, stage, a.reviewer_id AS reviewer_a, b.reviewer_id AS reviewer_b, count(*) AS shared,
       avg(a.mark - b.mark) AS mean_diff, avg(abs(a.mark - b.mark)) AS mean_abs_diff,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.mark) > 1 AND count(DISTINCT b.mark) > 1
            THEN corr(a.mark, b.mark) END AS correlation
FROM marks a JOIN marks b USING (cohort_id, stage, cas_id)
WHERE a.reviewer_id < b.reviewer_id
GROUP BY ALL
