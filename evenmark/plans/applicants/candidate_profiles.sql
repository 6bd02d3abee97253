-- uses: wide_profiles
SELECT * FROM wide_profiles WHERE layout IN ('video', 'votes', 'panel')
