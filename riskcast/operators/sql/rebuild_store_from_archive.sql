-- uses: scored_newest, classified_versions, cities_after
WITH last AS (SELECT max(snapshot_date) AS d FROM classified_versions WHERE reason IS NULL)
SELECT row_number() OVER (ORDER BY city_id, date) AS id,
       CAST(city_id AS BIGINT) AS city_id, date,
       TRY_CAST(temperature_2m_max AS DECIMAL(4,1)) AS temperature_2m_max,
       TRY_CAST(temperature_2m_min AS DECIMAL(4,1)) AS temperature_2m_min,
       TRY_CAST(precipitation_sum AS DECIMAL(5,1)) AS precipitation_sum,
       TRY_CAST(precipitation_probability_max AS SMALLINT) AS precipitation_probability_max,
       TRY_CAST(wind_speed_10m_max AS DECIMAL(5,1)) AS wind_speed_10m_max,
       TRY_CAST(wind_gusts_10m_max AS DECIMAL(5,1)) AS wind_gusts_10m_max,
       TRY_CAST(weather_code AS SMALLINT) AS weather_code,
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
       TRY_CAST(risk_score AS DECIMAL(4,1)) AS risk_score, risk_level,
       dayname(date) AS day_of_week, isodow(date) IN (6, 7) AS is_weekend,
       CAST(date - least(date, last.d) AS SMALLINT) AS days_ahead,
       CAST(least(date, last.d) AS TIMESTAMP) + CAST('{run_time}' AS INTERVAL) AS run_date
FROM scored_newest, last
WHERE city_id IN (SELECT id FROM cities_after)
