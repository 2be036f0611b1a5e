-- uses: serving_rows
SELECT city_ascii, max(temperature_2m_max) AS temp_max_prevue
FROM serving_rows GROUP BY city_ascii
ORDER BY temp_max_prevue DESC NULLS LAST, city_ascii LIMIT 10
