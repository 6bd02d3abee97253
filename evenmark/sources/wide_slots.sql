-- Every review slot of the wide exports that has a filled cell.
-- uses: wide_cells
SELECT layout, cohort_id, cas_id,
       CASE WHEN name SIMILAR TO '(assignment|vote).*' THEN 'application'
            WHEN name LIKE 'phase_ii%' THEN 'phase_ii'
            ELSE replace(regexp_extract(name, '^interview_(.+)_[a-z]+_[0-9]+$', 1), 'mmi_1_2', 'mmi')
       END AS kind,
       regexp_extract(name, '[0-9]+$')::INTEGER AS slot,
       max(cell) FILTER (name SIMILAR TO '.*viewer_[0-9]+') AS reviewer,
       max(cell) FILTER (name SIMILAR TO '.*_score_[0-9]+' AND name NOT LIKE '%vote%') AS score_text,
       max(number) FILTER (name SIMILAR TO '.*_score_[0-9]+' AND name NOT LIKE '%vote%') AS score,
       max(cell) FILTER (name SIMILAR TO '.*_remarks?_[0-9]+') AS remark,
       max(number) FILTER (name SIMILAR TO '.*vote_(yes|interview_1_yes_0_no)_score.*') != 0 AS vote_yes,
       max(number) FILTER (name LIKE 'vote_no_score%') != 0 AS vote_no,
       max(number) FILTER (name LIKE 'vote_video_interview_first_score%') != 0 AS vote_video,
       max(cell) FILTER (name LIKE 'vote_no_comments%') AS comments_no,
       max(cell) FILTER (name LIKE 'vote_yes_comments%') AS comments_yes,
       max(cell) FILTER (name LIKE 'vote_video_interview_first_comments%') AS comments_video
FROM wide_cells
WHERE name SIMILAR TO '(assignment|vote|phase_ii|interview).*_[0-9]+'
GROUP BY ALL
