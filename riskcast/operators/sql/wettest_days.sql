-- uses: serving_rows
SELECT city_ascii, date, precipitation_sum
FROM serving_rows WHERE precipitation_sum > 0
ORDER BY precipitation_sum DESC, city_ascii, date, city_id LIMIT 10
