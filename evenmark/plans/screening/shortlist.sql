-- uses: application_video_sheet
SELECT cohort_id, cas_id, score_adj,
       rank() OVER (PARTITION BY cohort_id ORDER BY score_adj DESC) AS score_rank,
       score_rank <= 28 AS in_shortlist,
       count(*) OVER (PARTITION BY cohort_id) AS cohort_size
FROM application_video_sheet
QUALIFY score_rank <= 40
