-- uses: silver_rows
SELECT city_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       city_id IN (SELECT id FROM city_catalog WHERE id IS NOT NULL) AS in_catalog,
       city_id IN (SELECT id FROM cities) AS stored
FROM silver_rows
WHERE city_ascii IS NULL
GROUP BY city_id
