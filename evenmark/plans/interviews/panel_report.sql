-- uses: panel_values, preference_digest
SELECT cohort_id, cas_id, sheet_rank, full_name, rewritten AS school_abbrev,
       round_even(total::DECIMAL(30, 8), 1)::DOUBLE AS total,
       round_even(fit::DECIMAL(30, 8), 1)::DOUBLE AS fit,
       round_even(leadership::DECIMAL(30, 8), 1)::DOUBLE AS leadership,
       round_even(preceptor::DECIMAL(30, 8), 1)::DOUBLE AS preceptor,
       round_even(mmi::DECIMAL(30, 8), 1)::DOUBLE AS mmi,
       round_even(residents::DECIMAL(30, 8), 1)::DOUBLE AS residents,
       round_even(admin::DECIMAL(30, 8), 1)::DOUBLE AS admin,
       round_even(app_score::DECIMAL(30, 8), 1)::DOUBLE AS app_score,
       round_even(gpa::DECIMAL(30, 8), 2)::DOUBLE AS gpa,
       interests
FROM panel_values
JOIN (FROM wide_profiles WHERE layout = 'panel') USING (cohort_id, cas_id)
LEFT JOIN preference_digest USING (cohort_id, cas_id)
LEFT JOIN rewritten_labels ON label = school AND rule_set = 'school'
