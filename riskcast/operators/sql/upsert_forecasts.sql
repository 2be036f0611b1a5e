-- uses: gold_rows, cities_after
WITH batch AS (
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
         TRY_CAST(days_ahead AS SMALLINT) AS days_ahead,
         CAST(TIMESTAMP '{run_ts}' AS TIMESTAMP) AS run_date
  FROM gold_rows
  WHERE city_id IN (SELECT id FROM cities_after)
)
SELECT f.* FROM forecasts f
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.city_id = f.city_id AND b.date = f.date)
UNION ALL
SELECT coalesce(f.id, (SELECT coalesce(max(id), 0) FROM forecasts)
                    + row_number() OVER (PARTITION BY f.id IS NULL ORDER BY b.city_id, b.date)) AS id, b.*
FROM batch b LEFT JOIN forecasts f ON b.city_id = f.city_id AND b.date = f.date
