SELECT line_no, city_ascii, lat, lng, country, admin_name, population, id, n_copies
FROM (
  SELECT line_no, city_ascii, lat, lng, country, admin_name, population, id,
         count(*) OVER (PARTITION BY city_ascii, lat, lng, country, admin_name, population, id)
           AS n_copies
  FROM city_catalog
  WHERE country = '{country}'
) t
WHERE n_copies >= 2
