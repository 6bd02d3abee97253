-- uses: csv_cells
SELECT cohort_id, cas_id, file_id, median(number) AS interview_median, sum(number) AS interview_total,
       count(*) AS num_interview_scores
FROM csv_cells
WHERE is_current AND kind = 'interview' AND number IS NOT NULL
  AND starts_with(name, 'interview_') AND regexp_matches(name, '_score_[0-9]+$')
GROUP BY ALL
