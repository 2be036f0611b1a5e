-- uses: serving_rows
SELECT city_ascii, (SELECT min(date) FROM serving_rows) AS min_date,
       (SELECT max(date) FROM serving_rows) AS max_date
FROM serving_rows GROUP BY city_ascii
