SELECT id, city_id, date,
       CAST(temperature_2m_max AS DOUBLE) AS temperature_2m_max,
       CAST(precipitation_sum AS DOUBLE) AS precipitation_sum,
       CAST(wind_gusts_10m_max AS DOUBLE) AS wind_gusts_10m_max,
       CAST(weather_code AS INTEGER) AS weather_code,
       temperature_category AS s_temperature_category,
       precipitation_category AS s_precipitation_category,
       wind_category AS s_wind_category, weather_category AS s_weather_category,
       risk_score AS stored_score, risk_level AS stored_level
FROM forecasts
