-- uses: selected_cities, gold_rows, cities_after
WITH cb AS (
  SELECT *,
    id IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY id) AS dup,
    (lat IS NOT NULL AND TRY_CAST(lat AS DECIMAL(9,6)) IS NULL)
      OR (lng IS NOT NULL AND TRY_CAST(lng AS DECIMAL(9,6)) IS NULL)
      OR (population IS NOT NULL AND TRY_CAST(population AS INTEGER) IS NULL) AS overflow
  FROM selected_cities
), fb AS (
  SELECT *,
    count(*) OVER (PARTITION BY city_id, date) AS n_key,
    city_id NOT IN (SELECT id FROM cities_after) AS orphan,
    (temperature_2m_max IS NOT NULL AND TRY_CAST(temperature_2m_max AS DECIMAL(4,1)) IS NULL)
      OR (temperature_2m_min IS NOT NULL AND TRY_CAST(temperature_2m_min AS DECIMAL(4,1)) IS NULL)
      OR (precipitation_sum IS NOT NULL AND TRY_CAST(precipitation_sum AS DECIMAL(5,1)) IS NULL)
      OR (wind_speed_10m_max IS NOT NULL AND TRY_CAST(wind_speed_10m_max AS DECIMAL(5,1)) IS NULL)
      OR (wind_gusts_10m_max IS NOT NULL AND TRY_CAST(wind_gusts_10m_max AS DECIMAL(5,1)) IS NULL)
      OR (precipitation_probability_max IS NOT NULL
          AND TRY_CAST(precipitation_probability_max AS SMALLINT) IS NULL)
      OR (weather_code IS NOT NULL AND TRY_CAST(weather_code AS SMALLINT) IS NULL)
      OR (risk_score IS NOT NULL AND TRY_CAST(risk_score AS DECIMAL(4,1)) IS NULL)
      OR (days_ahead IS NOT NULL AND TRY_CAST(days_ahead AS SMALLINT) IS NULL) AS overflow,
    length(temperature_category) > 30 OR length(precipitation_category) > 30
      OR length(wind_category) > 30 OR length(weather_category) > 30
      OR length(risk_level) > 20 OR length(day_of_week) > 15 AS too_long
  FROM gold_rows
)
SELECT 'city_id_null' AS constraint_name, count(*) FILTER (WHERE id IS NULL) AS n_violations FROM cb
UNION ALL SELECT 'city_id_duplicate', count(*) FILTER (WHERE dup) FROM cb
UNION ALL SELECT 'city_name_null', count(*) FILTER (WHERE city_ascii IS NULL) FROM cb
UNION ALL SELECT 'city_name_too_long', count(*) FILTER (WHERE length(city_ascii) > 100) FROM cb
UNION ALL SELECT 'city_position_null', count(*) FILTER (WHERE lat IS NULL OR lng IS NULL) FROM cb
UNION ALL SELECT 'forecast_key_duplicate', count(*) FILTER (WHERE n_key > 1) FROM fb
UNION ALL SELECT 'forecast_orphan', count(*) FILTER (WHERE orphan) FROM fb
UNION ALL SELECT 'forecast_level_null', count(*) FILTER (WHERE risk_level IS NULL) FROM fb
UNION ALL SELECT 'label_too_long', count(*) FILTER (WHERE too_long) FROM fb
UNION ALL SELECT 'value_overflow',
  (SELECT count(*) FILTER (WHERE overflow) FROM cb) + (SELECT count(*) FILTER (WHERE overflow) FROM fb)
