SELECT CAST(city_id AS BIGINT) AS city_id, date,
       TRY_CAST(temperature_2m_max AS DECIMAL(4,1)) AS temperature_2m_max,
       TRY_CAST(temperature_2m_min AS DECIMAL(4,1)) AS temperature_2m_min,
       TRY_CAST(precipitation_sum AS DECIMAL(5,1)) AS precipitation_sum,
       TRY_CAST(precipitation_probability_max AS SMALLINT) AS precipitation_probability_max,
       TRY_CAST(wind_speed_10m_max AS DECIMAL(5,1)) AS wind_speed_10m_max,
       TRY_CAST(wind_gusts_10m_max AS DECIMAL(5,1)) AS wind_gusts_10m_max,
       TRY_CAST(weather_code AS SMALLINT) AS weather_code,
       temperature_category, precipitation_category, wind_category, weather_category,
       TRY_CAST(risk_score AS DECIMAL(4,1)) AS risk_score, risk_level, day_of_week, is_weekend,
       TRY_CAST(days_ahead AS SMALLINT) AS days_ahead
FROM gold_rows
WHERE city_id IN (SELECT id FROM cities_after)
