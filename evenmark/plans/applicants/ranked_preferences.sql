-- uses: wide_choices
SELECT cohort_id, cas_id, preference, interest FROM wide_choices WHERE layout = 'votes'
