-- uses: store_rescored
SELECT f.id, f.city_id, f.date, f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum,
       f.precipitation_probability_max, f.wind_speed_10m_max, f.wind_gusts_10m_max, f.weather_code,
       CASE WHEN r.n_diff > 0 THEN r.n_temperature_category ELSE f.temperature_category END
         AS temperature_category,
       CASE WHEN r.n_diff > 0 THEN r.n_precipitation_category ELSE f.precipitation_category END
         AS precipitation_category,
       CASE WHEN r.n_diff > 0 THEN r.n_wind_category ELSE f.wind_category END AS wind_category,
       CASE WHEN r.n_diff > 0 THEN r.n_weather_category ELSE f.weather_category END
         AS weather_category,
       CASE WHEN r.n_diff > 0 THEN CAST(r.risk_score AS DECIMAL(4,1)) ELSE f.risk_score END
         AS risk_score,
       CASE WHEN r.n_diff > 0 THEN r.risk_level ELSE f.risk_level END AS risk_level,
       f.day_of_week, f.is_weekend, f.days_ahead,
       CASE WHEN r.n_diff > 0 THEN CAST(TIMESTAMP '{run_ts}' AS TIMESTAMP) ELSE f.run_date END
         AS run_date
FROM forecasts f JOIN store_rescored r ON f.id = r.id
