-- uses: contact_rows
SELECT cycle_year, graduation_date, count(*) AS people FROM contact_rows GROUP BY ALL
