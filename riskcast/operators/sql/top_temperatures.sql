-- uses: selection_rows
SELECT city_ascii, max(temperature_2m_max) AS temperature_2m_max
FROM selection_rows GROUP BY city_ascii
ORDER BY temperature_2m_max DESC NULLS LAST, city_ascii LIMIT 10
