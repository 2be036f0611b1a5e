SELECT * FROM (
  WITH clean AS (
    SELECT id, city_ascii, CAST(lat AS DECIMAL(9,6)) AS lat, CAST(lng AS DECIMAL(9,6)) AS lng,
           CAST(population AS INTEGER) AS population
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn
          FROM selected_cities) t
    WHERE rn = 1 AND id IS NOT NULL AND city_ascii IS NOT NULL AND length(city_ascii) <= 100
      AND lat IS NOT NULL AND lng IS NOT NULL
  )
  SELECT id, city_ascii, lat, lng, population FROM cities
  WHERE id NOT IN (SELECT id FROM clean)
  UNION ALL
  SELECT id, city_ascii, lat, lng, population FROM clean
) u
