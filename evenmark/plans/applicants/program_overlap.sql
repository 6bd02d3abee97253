WITH applicants AS (
    SELECT cycle_year, program_id, cas_id, count(*) OVER (PARTITION BY cycle_year, program_id) AS size
    FROM (SELECT DISTINCT cycle_year, program_id, cas_id FROM app_exports_phased JOIN cohorts USING (cohort_id))
), pairs AS (
    SELECT cycle_year, own.program_id, rival.program_id AS rival_id, count(*) AS shared,
           count(*) / (own.size + rival.size - count(*)) AS jaccard
    FROM applicants own JOIN applicants rival USING (cycle_year, cas_id)
    WHERE own.program_id != rival.program_id
    GROUP BY cycle_year, own.program_id, rival.program_id, own.size, rival.size
)
SELECT cycle_year, program_id, rival_id,
       row_number() OVER (PARTITION BY cycle_year, program_id ORDER BY jaccard DESC, rival_id)::INTEGER AS rival_rank,
       shared, jaccard
FROM pairs
QUALIFY rival_rank <= 5
