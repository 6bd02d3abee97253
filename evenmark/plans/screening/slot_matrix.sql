-- uses: wide_reviews
SELECT cohort_id, cas_id,
       max(score_adj) FILTER (slot = 0) AS score_0,
       max(score_adj) FILTER (slot = 1) AS score_1,
       max(score_adj) FILTER (slot = 2) AS score_2,
       max(fit) FILTER (slot = 0) AS fit_0,
       max(fit) FILTER (slot = 1) AS fit_1,
       max(fit) FILTER (slot = 2) AS fit_2,
       coalesce(string_agg(fit::INTEGER, ',' ORDER BY slot), '') AS fit_text
FROM wide_reviews
WHERE layout = 'votes'
GROUP BY ALL
