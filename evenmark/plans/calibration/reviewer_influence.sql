-- uses: feed_standings
WITH reviews AS (
    FROM feed_reviews WHERE stage = 'application'
), left_out AS (
    SELECT cohort_id, cas_id, own.reviewer_id,
           median(score_adj) FILTER (reviews.reviewer_id IS DISTINCT FROM own.reviewer_id) AS rest
    FROM (SELECT DISTINCT cohort_id, cas_id, reviewer_id FROM reviews WHERE reviewer_id IS NOT NULL) own
    JOIN reviews USING (cohort_id, cas_id)
    GROUP BY ALL
)
SELECT cohort_id, reviewer_id, count(*) AS candidates, count(*) - count(rest) AS sole,
       avg(abs(standing - rest)) AS mean_shift, max(abs(standing - rest)) AS max_shift,
       count(*) FILTER (standing >= cut_score AND rest < cut_score) AS lifted,
       count(*) FILTER (standing < cut_score AND rest >= cut_score) AS sunk
FROM left_out JOIN feed_standings USING (cohort_id, cas_id)
GROUP BY ALL
