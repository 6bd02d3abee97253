-- Each candidate's reviews of one kind, summarised.
-- uses: wide_reviews
SELECT layout, cohort_id, cas_id, kind, count(*) AS reviews,
       median(score_adj) AS score_adj_median, median(score) AS score_median, median(fit) AS fit_median,
       count(*) FILTER (fit <= 2) AS low_fit, count(*) FILTER (vote_yes) AS onsite_yes,
       count(*) FILTER (vote_no) AS onsite_no, count(*) FILTER (vote_video) AS video_first
FROM wide_reviews
GROUP BY ALL
