WITH entered AS (
    SELECT row_id, cohort_id, designation, last_name, first_name, pharmacy_school,
           if(isnan(COLUMNS('^gpa|^application|_[12]$')), NULL, COLUMNS('^gpa|^application|_[12]$'))
    FROM phase_two_scores
), summed AS (
    SELECT *,
           list_sum([leadership_1, leadership_2, preceptor_1, preceptor_2,
                     mmi_1, mmi_2, residents_1, residents_2]) AS interview_score,
           [leadership_fit_1, leadership_fit_2, preceptor_fit_1, preceptor_fit_2,
            mmi_fit_1, mmi_fit_2, residents_fit_1, residents_fit_2] AS fits,
           list_median(fits) AS median_fit
    FROM entered
    WHERE designation = 'PGY 1 - Phase II' AND leadership_1 IS NOT NULL
)
SELECT row_id, cohort_id,
       row_number() OVER (PARTITION BY cohort_id
           ORDER BY median_fit DESC NULLS LAST, interview_score DESC, row_id) AS sheet_rank,
       last_name, first_name, pharmacy_school, gpa, interview_score, median_fit,
       list_max(fits) AS fit_max, list_min(fits) AS fit_min, application_score, application_fit
FROM summed
