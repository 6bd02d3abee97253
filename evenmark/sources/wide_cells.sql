-- Every filled cell of the wide exports.
-- uses: wide_rows
SELECT *, CASE WHEN regexp_full_match(cell, '[-+]?[0-9]+(\.[0-9]+)?') THEN cell::DOUBLE END AS number
FROM (UNPIVOT wide_rows ON COLUMNS(* EXCLUDE (layout, cohort_id, cas_id)) INTO NAME name VALUE cell)
