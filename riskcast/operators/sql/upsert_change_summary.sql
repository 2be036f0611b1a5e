-- uses: gold_rows, cities_after
WITH b AS (
  SELECT city_id, date,
         TRY_CAST(temperature_2m_max AS DECIMAL(4,1)) AS temperature_2m_max,
         TRY_CAST(temperature_2m_min AS DECIMAL(4,1)) AS temperature_2m_min,
         TRY_CAST(precipitation_sum AS DECIMAL(5,1)) AS precipitation_sum,
         TRY_CAST(precipitation_probability_max AS SMALLINT) AS precipitation_probability_max,
         TRY_CAST(wind_speed_10m_max AS DECIMAL(5,1)) AS wind_speed_10m_max,
         TRY_CAST(wind_gusts_10m_max AS DECIMAL(5,1)) AS wind_gusts_10m_max,
         TRY_CAST(weather_code AS SMALLINT) AS weather_code,
         temperature_category, precipitation_category, wind_category, weather_category,
         TRY_CAST(risk_score AS DECIMAL(4,1)) AS risk_score, risk_level,
         city_id IN (SELECT id FROM cities_after) AS known
  FROM gold_rows
)
SELECT change, count(*) AS n_rows FROM (
  SELECT CASE
    WHEN NOT b.known THEN 'orphan'
    WHEN f.id IS NULL THEN 'inserted'
    WHEN b.temperature_2m_max IS NOT DISTINCT FROM f.temperature_2m_max
     AND b.temperature_2m_min IS NOT DISTINCT FROM f.temperature_2m_min
     AND b.precipitation_sum IS NOT DISTINCT FROM f.precipitation_sum
     AND b.precipitation_probability_max IS NOT DISTINCT FROM f.precipitation_probability_max
     AND b.wind_speed_10m_max IS NOT DISTINCT FROM f.wind_speed_10m_max
     AND b.wind_gusts_10m_max IS NOT DISTINCT FROM f.wind_gusts_10m_max
     AND b.weather_code IS NOT DISTINCT FROM f.weather_code
     AND b.temperature_category IS NOT DISTINCT FROM f.temperature_category
     AND b.precipitation_category IS NOT DISTINCT FROM f.precipitation_category
     AND b.wind_category IS NOT DISTINCT FROM f.wind_category
     AND b.weather_category IS NOT DISTINCT FROM f.weather_category
     AND b.risk_score IS NOT DISTINCT FROM f.risk_score
     AND b.risk_level IS NOT DISTINCT FROM f.risk_level THEN 'unchanged'
    ELSE 'updated' END AS change
  FROM b LEFT JOIN forecasts f ON b.city_id = f.city_id AND b.date = f.date
) t
GROUP BY change
