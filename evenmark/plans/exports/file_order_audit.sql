-- uses: export_sheet_run
WITH listed AS (
    SELECT cohort_id, cas_id, record_no, score_adj_median,
           row_number() OVER (PARTITION BY cohort_id ORDER BY score_adj_median DESC NULLS LAST, record_no) AS file_rank,
           sheet_rank AS id_rank, (file_rank <= 28) != (id_rank <= 28) AS crossed_cut,
           nullif(nullif(fields[list_position(list_transform(
               header, lambda name: contains(name, 'pharmacy_school') AND NOT contains(name, 'gpa')
           ), true)], ''), 'NA') AS school
    FROM export_sheet_run JOIN csv_records USING (cohort_id, cas_id, file_id)
    WHERE status = 'accepted'
), levels AS (
    SELECT cohort_id, school, row_number() OVER (PARTITION BY cohort_id ORDER BY min(record_no)) AS school_level
    FROM listed
    WHERE school IS NOT NULL
    GROUP BY cohort_id, school
)
SELECT listed.*, school_level FROM listed LEFT JOIN levels USING (cohort_id, school)
