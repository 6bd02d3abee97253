-- uses: tidy_station_values
SELECT *, median(station_median) OVER (PARTITION BY cohort_id, station) AS cohort_median,
       station_median - cohort_median AS lead_over_cohort
FROM (
    SELECT cohort_id, cas_id, station, count(*) AS scores, median(parsed) AS station_median
    FROM tidy_station_values
    WHERE metric = 'score' AND parsed IS NOT NULL
    GROUP BY ALL
)
