-- Every review of the wide exports, adjusted within its cohort and kind. Panel reviews need a name.
-- uses: wide_slots
SELECT *,
       nullif(regexp_extract(CASE WHEN layout = 'panel' THEN replace(remark, 'MMI 1-2', '') ELSE remark END,
                             '[0-9]'), '')::DOUBLE AS fit,
       median(score) OVER (PARTITION BY layout, cohort_id, kind) AS overall_median,
       (overall_median - median(score) OVER (PARTITION BY layout, cohort_id, kind, reviewer)) / 2 AS adjustment,
       score + adjustment AS score_adj
FROM wide_slots
WHERE score IS NOT NULL AND (layout != 'panel' OR kind = 'application' OR reviewer IS NOT NULL)
