-- uses: contact_rows
WITH homes AS (SELECT cycle_year, lower(state) AS state, count(*) AS people FROM contact_rows GROUP BY ALL)
SELECT cycle_year, point_id, state_name, polygon_no, point_no, lon, lat,
       sum(people) FILTER (state IN (lower(state_name), lower(state_code)))::BIGINT AS people
FROM (SELECT *, unnest((SELECT list(homes) FROM homes), recursive := true) FROM state_outlines)
GROUP BY ALL
