-- uses: wide_choices
SELECT cycle_year, interest, sum(preference)::BIGINT AS points,
       count(*) FILTER (preference = 3) AS first_choices,
       coalesce(sum(preference) FILTER (invited), 0)::BIGINT AS invited_points,
       points / sum(points) OVER (PARTITION BY cycle_year) AS point_share
FROM wide_choices
JOIN cohorts USING (cohort_id)
LEFT JOIN (SELECT DISTINCT cohort_id, cas_id, true AS invited FROM panel_exports) USING (cohort_id, cas_id)
WHERE layout IN ('video', 'votes')
GROUP BY cycle_year, interest
