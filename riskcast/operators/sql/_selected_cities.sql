SELECT city_ascii, lat, lng, country, admin_name, population, id, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_ascii ORDER BY line_no) AS rn
  FROM city_catalog
  WHERE country = '{country}'
) t
WHERE rn = 1 AND population > {min_population}
