-- uses: contact_rows
SELECT cycle_year, school, count(*) AS people,
       row_number() OVER (PARTITION BY cycle_year ORDER BY people DESC, school NULLS LAST) AS sort_position
FROM contact_rows
GROUP BY cycle_year, school
