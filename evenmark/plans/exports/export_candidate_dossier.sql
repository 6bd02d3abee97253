-- uses: csv_reviews
WITH profiles AS (
    SELECT cohort_id, kind, cas_id,
           list(cell) FILTER (contains(name, 'pharmacy_school') AND NOT contains(name, 'gpa')) AS schools,
           list(number) FILTER (contains(name, 'gpa')) AS gpas,
           replace(max(cell) FILTER (name = 'custom_field_interest_1'), 'Not Specified', '') AS interest_1,
           replace(max(cell) FILTER (name = 'custom_field_interest_2'), 'Not Specified', '') AS interest_2,
           replace(max(cell) FILTER (name = 'custom_field_interest_3'), 'Not Specified', '') AS interest_3,
           max(cell) FILTER (name = 'custom_field_in-house_rec') = 'Y' AS in_house_rec,
           bool_or(regexp_matches(name, '_question_(yes|interview_1_yes_0_no)_score_')) AS asks_yes,
           bool_or(contains(name, '_question_no_score_')) AS asks_no,
           bool_or(contains(name, '_question_video_interview_first_score_')) AS asks_video
    FROM csv_cells WHERE is_current GROUP BY ALL
), votes AS (
    SELECT cohort_id, kind, cas_id, list(score ORDER BY score) AS scores, count(*) FILTER (vote_yes) AS yes_votes,
           count(*) FILTER (vote_no) AS no_votes, count(*) FILTER (vote_video) AS video_votes
    FROM csv_reviews GROUP BY ALL
), records AS (
    SELECT * REPLACE (coalesce(scores, []) AS scores),
           CASE WHEN len(schools) = 1 THEN schools[1] END AS school, CASE WHEN len(gpas) = 1 THEN gpas[1] END AS gpa
    FROM profiles LEFT JOIN votes USING (cohort_id, kind, cas_id)
)
SELECT cohort_id, cas_id, CASE WHEN a.kind != i.kind THEN 'both' ELSE coalesce(a.kind, i.kind) END AS found_in,
       coalesce(a.school, i.school) AS school, coalesce(a.gpa, i.gpa) AS gpa,
       coalesce(a.interest_1, i.interest_1) AS interest_1, coalesce(a.interest_2, i.interest_2) AS interest_2,
       coalesce(a.interest_3, i.interest_3) AS interest_3, coalesce(a.in_house_rec, i.in_house_rec) AS in_house_rec,
       CASE WHEN a.asks_yes THEN a.yes_votes END AS onsite_yes, CASE WHEN a.asks_no THEN a.no_votes END AS onsite_no,
       CASE WHEN a.asks_video THEN a.video_votes END AS video_first, a.scores = i.scores AS scores_agree
FROM (FROM records WHERE kind = 'application') a
FULL JOIN (FROM records WHERE kind = 'interview') i USING (cohort_id, cas_id)
