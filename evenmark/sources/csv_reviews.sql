-- Every numerically scored application slot of a current file's accepted records, with its votes.
-- uses: csv_cells
SELECT cohort_id, kind, cas_id, part.phase != '' AS second_phase, part.slot,
       max(number) FILTER (part.field = 'score') AS score,
       max(cell) FILTER (part.field = 'reviewer') AS reviewer,
       bool_or(number != 0) FILTER (part.field SIMILAR TO 'question_(yes|interview_1_yes_0_no)_score') AS vote_yes,
       bool_or(number != 0) FILTER (part.field = 'question_no_score') AS vote_no,
       bool_or(number != 0) FILTER (part.field = 'question_video_interview_first_score') AS vote_video
FROM (
    SELECT *, regexp_extract(name, '^assignments?_application_scoring_(phase_ii_|)(.+)_([0-9]+)$',
                             ['phase', 'field', 'slot']) AS part
    FROM csv_cells
    WHERE is_current
)
GROUP BY ALL
HAVING score IS NOT NULL
