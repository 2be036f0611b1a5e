-- uses: selected_cities
WITH b AS (
  SELECT id, city_ascii, CAST(lat AS DECIMAL(9,6)) AS lat, CAST(lng AS DECIMAL(9,6)) AS lng,
         CAST(population AS INTEGER) AS population
  FROM (SELECT * FROM selected_cities QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1)
)
SELECT coalesce(b.id, s.id) AS id,
       CASE WHEN b.id IS NULL THEN 'not_selected' WHEN s.id IS NULL THEN 'new'
            WHEN b.city_ascii <> s.city_ascii THEN 'renamed'
            WHEN b.lat <> s.lat OR b.lng <> s.lng THEN 'moved'
            WHEN b.population IS DISTINCT FROM s.population THEN 'population'
            ELSE 'unchanged' END AS change,
       coalesce(b.city_ascii, s.city_ascii) AS city_ascii,
       s.city_ascii AS stored_name
FROM b FULL OUTER JOIN cities s ON b.id = s.id
