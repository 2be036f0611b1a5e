SELECT city_id, date, temperature_2m_max, temperature_2m_min, precipitation_sum,
       precipitation_probability_max, wind_speed_10m_max, wind_gusts_10m_max, weather_code,
       CASE WHEN temperature_2m_max >= 45 THEN 'Extreme' WHEN temperature_2m_max >= 33 THEN 'Chaude'
            WHEN temperature_2m_max >= 20 THEN 'Moderee' ELSE 'Fraiche' END AS temperature_category,
       CASE WHEN precipitation_sum >= 35 THEN 'Forte' WHEN precipitation_sum >= 15 THEN 'Moderee'
            WHEN precipitation_sum > 0 THEN 'Faible' ELSE 'Aucune' END AS precipitation_category,
       CASE WHEN wind_gusts_10m_max >= 90 THEN 'Danger' WHEN wind_gusts_10m_max >= 30 THEN 'Fort'
            ELSE 'Normal' END AS wind_category,
       CASE WHEN weather_code = 0 THEN 'Ciel degage' WHEN weather_code BETWEEN 1 AND 3 THEN 'Nuageux'
            WHEN weather_code IN (45, 48) THEN 'Brouillard'
            WHEN weather_code BETWEEN 51 AND 67 THEN 'Pluie/Bruine'
            WHEN weather_code BETWEEN 71 AND 86 THEN 'Neige'
            WHEN weather_code IN (95, 96, 99) THEN 'Orage' ELSE 'Inconnu' END AS weather_category,
       risk_score, risk_level,
       dayname(date) AS day_of_week,
       isodow(date) IN (6, 7) AS is_weekend,
       CAST(date - DATE '{as_of}' AS INTEGER) AS days_ahead
FROM {scored} g
WHERE date >= DATE '{as_of}'
