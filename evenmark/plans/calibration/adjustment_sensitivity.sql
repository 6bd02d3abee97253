-- uses: feed_standings
WITH ranked AS (
    SELECT cohort_id, cas_id, factor_pct,
           median(score + (cohort_median - reviewer_median) * factor_pct / 100) AS value,
           row_number() OVER (PARTITION BY cohort_id, factor_pct ORDER BY value DESC, cas_id) AS place
    FROM (SELECT *, unnest([0, 25, 50, 75, 100]) AS factor_pct FROM feed_reviews WHERE stage = 'application')
    GROUP BY cohort_id, cas_id, factor_pct
)
SELECT cohort_id, factor_pct, count(*) AS candidates, count(*) FILTER (place != sheet_rank) AS moved,
       avg(abs(place - sheet_rank)) AS mean_shift, max(abs(place - sheet_rank)) AS max_shift,
       count(*) FILTER (place <= 28 AND sheet_rank <= 28) AS shortlist_kept
FROM ranked JOIN feed_standings USING (cohort_id, cas_id)
GROUP BY ALL
