-- uses: contact_rows
SELECT city || ', ' || coalesce(state_name, lower(state)) AS home_city, state_name IS NOT NULL AS on_map,
       count(*) AS contact_rows, count(DISTINCT cas_id) AS people
FROM (
    SELECT *, (SELECT min(o.state_name) FROM state_outlines o
               WHERE lower(state) IN (lower(o.state_name), lower(o.state_code))) AS state_name
    FROM contact_rows
)
GROUP BY ALL
