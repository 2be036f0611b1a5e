-- uses: scored_bronze
UNPIVOT (
  SELECT snapshot_date, count(*) AS rows,
    count(*) FILTER (temperature_2m_max IS NULL) AS missing_temperature_2m_max,
    count(*) FILTER (temperature_2m_min IS NULL) AS missing_temperature_2m_min,
    count(*) FILTER (precipitation_sum IS NULL) AS missing_precipitation_sum,
    count(*) FILTER (precipitation_probability_max IS NULL) AS missing_precipitation_probability_max,
    count(*) FILTER (wind_speed_10m_max IS NULL) AS missing_wind_speed_10m_max,
    count(*) FILTER (wind_gusts_10m_max IS NULL) AS missing_wind_gusts_10m_max,
    count(*) FILTER (weather_code IS NULL) AS missing_weather_code,
    count(*) FILTER (temperature_2m_min > temperature_2m_max) AS min_above_max,
    count(*) FILTER (precipitation_sum < 0) AS negative_rain,
    count(*) FILTER (wind_speed_10m_max < 0) AS negative_wind,
    count(*) FILTER (risk_level = 'Faible') AS level_Faible,
    count(*) FILTER (risk_level = 'Modere') AS level_Modere,
    count(*) FILTER (risk_level = 'Eleve') AS level_Eleve,
    count(*) FILTER (risk_level = 'Critique') AS level_Critique
  FROM scored_bronze GROUP BY snapshot_date
) ON COLUMNS(* EXCLUDE snapshot_date) INTO NAME metric VALUE n
