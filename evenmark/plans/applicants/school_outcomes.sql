-- uses: wide_profiles, wide_summaries, tidy_references
WITH letters AS (
    SELECT layout, cohort_id, cas_id, count(*) AS ratings, count(*) FILTER (rating = 'Highly Recommend') AS top
    FROM tidy_references GROUP BY ALL
)
SELECT school, count(*) AS candidates, count(DISTINCT cas_id) AS people, median(gpa) AS gpa_median,
       median(score_adj_median) AS score_adj_median, sum(top) / sum(ratings) AS top_rating_share,
       count(invited) / count(*) AS invite_rate
FROM wide_profiles
LEFT JOIN wide_summaries USING (layout, cohort_id, cas_id)
LEFT JOIN letters USING (layout, cohort_id, cas_id)
LEFT JOIN (SELECT DISTINCT cohort_id, cas_id, true AS invited FROM panel_exports) USING (cohort_id, cas_id)
WHERE layout = 'votes'
GROUP BY school
