-- uses: selection_rows
SELECT n_cities, mean_score, max_temp, n_cities_at_risk,
       printf('%.1f', mean_score) AS mean_text,
       printf('%.1f', CAST(max_temp AS DOUBLE)) || ' °C' AS max_temp_text
FROM (
  SELECT count(DISTINCT city_ascii) AS n_cities,
         CASE WHEN count(risk_score) > 0
              THEN sum(CAST(risk_score * 10 AS BIGINT)) / (count(risk_score) * 10e0) END AS mean_score,
         max(temperature_2m_max) AS max_temp,
         count(DISTINCT CASE WHEN risk_level IN ('Eleve', 'Critique') THEN city_ascii END)
           AS n_cities_at_risk,
         count(*) AS n_rows
  FROM selection_rows
) t
WHERE n_rows > 0
