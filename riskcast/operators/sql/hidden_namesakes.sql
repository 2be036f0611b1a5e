WITH lines AS (
  SELECT * FROM city_catalog WHERE country = '{country}'
), firsts AS (
  SELECT city_ascii, line_no AS first_line_no, population AS first_population
  FROM (SELECT *, row_number() OVER (PARTITION BY city_ascii ORDER BY line_no) AS rn FROM lines) t
  WHERE rn = 1
), best AS (
  SELECT l.city_ascii, l.line_no AS best_line_no, l.population AS best_population, l.id AS best_id,
         row_number() OVER (PARTITION BY l.city_ascii ORDER BY l.population DESC, l.line_no) AS rn
  FROM lines l JOIN firsts f ON l.city_ascii = f.city_ascii
  WHERE l.line_no > f.first_line_no AND l.population > {min_population}
)
SELECT f.city_ascii, f.first_line_no, f.first_population, b.best_line_no, b.best_population, b.best_id
FROM firsts f JOIN best b ON f.city_ascii = b.city_ascii AND b.rn = 1
WHERE f.first_population IS NULL OR f.first_population <= {min_population}
