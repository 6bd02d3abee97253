-- uses: wide_slots
WITH medians AS (
    SELECT cohort_id, cas_id, kind, median(score) AS value
    FROM wide_slots WHERE layout = 'panel' AND score IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT cohort_id, p.kind AS panel, a.value AS x, p.value AS y
    FROM medians a JOIN medians p USING (cohort_id, cas_id)
    WHERE a.kind = 'application' AND p.kind != 'application'
), ranked AS (
    SELECT *,
           (rank() OVER (w ORDER BY x) + count(*) OVER (w ORDER BY x)) / 2 AS x_rank,
           (rank() OVER (w ORDER BY y) + count(*) OVER (w ORDER BY y)) / 2 AS y_rank
    FROM pairs
    WINDOW w AS (PARTITION BY cohort_id, panel)
)
SELECT cohort_id, panel, count(*) AS candidates,
       if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM ranked
GROUP BY ALL
