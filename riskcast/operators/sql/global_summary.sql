SELECT count(DISTINCT city_id) AS nombre_villes, max(temperature_2m_max) AS temp_max_globale,
       max(precipitation_sum) AS precipitation_max_globale
FROM forecasts
