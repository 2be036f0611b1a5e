SELECT *,
  CAST(s_temperature_category IS DISTINCT FROM n_temperature_category AS INTEGER)
  + CAST(s_precipitation_category IS DISTINCT FROM n_precipitation_category AS INTEGER)
  + CAST(s_wind_category IS DISTINCT FROM n_wind_category AS INTEGER)
  + CAST(s_weather_category IS DISTINCT FROM n_weather_category AS INTEGER)
  + CAST(stored_score IS DISTINCT FROM CAST(risk_score AS DECIMAL(4,1)) AS INTEGER)
  + CAST(stored_level IS DISTINCT FROM risk_level AS INTEGER) AS n_diff
FROM (
  SELECT *,
    CASE WHEN temperature_2m_max >= 45 THEN 'Extreme' WHEN temperature_2m_max >= 33 THEN 'Chaude'
         WHEN temperature_2m_max >= 20 THEN 'Moderee' ELSE 'Fraiche' END AS n_temperature_category,
    CASE WHEN precipitation_sum >= 35 THEN 'Forte' WHEN precipitation_sum >= 15 THEN 'Moderee'
         WHEN precipitation_sum > 0 THEN 'Faible' ELSE 'Aucune' END AS n_precipitation_category,
    CASE WHEN wind_gusts_10m_max >= 90 THEN 'Danger' WHEN wind_gusts_10m_max >= 30 THEN 'Fort'
         ELSE 'Normal' END AS n_wind_category,
    CASE WHEN weather_code = 0 THEN 'Ciel degage' WHEN weather_code BETWEEN 1 AND 3 THEN 'Nuageux'
         WHEN weather_code IN (45, 48) THEN 'Brouillard'
         WHEN weather_code BETWEEN 51 AND 67 THEN 'Pluie/Bruine'
         WHEN weather_code BETWEEN 71 AND 86 THEN 'Neige'
         WHEN weather_code IN (95, 96, 99) THEN 'Orage' ELSE 'Inconnu' END AS n_weather_category
  FROM scored_store
) t
