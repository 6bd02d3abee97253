-- Every stated interest with its weight.
-- uses: wide_profiles
SELECT *
FROM (
    SELECT layout, cohort_id, cas_id,
           unnest([3, 2, 1]) AS preference, unnest([interest_1, interest_2, interest_3]) AS interest
    FROM wide_profiles
)
WHERE interest != ''
