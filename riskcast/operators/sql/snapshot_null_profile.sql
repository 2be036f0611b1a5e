-- uses: newest_rows
SELECT column_name, n_null FROM (
  SELECT count(*) - count(date) AS date, count(*) - count(city_id) AS city_id,
         count(*) - count(temperature_2m_max) AS temperature_2m_max,
         count(*) - count(temperature_2m_min) AS temperature_2m_min,
         count(*) - count(precipitation_sum) AS precipitation_sum,
         count(*) - count(precipitation_probability_max) AS precipitation_probability_max,
         count(*) - count(wind_speed_10m_max) AS wind_speed_10m_max,
         count(*) - count(wind_gusts_10m_max) AS wind_gusts_10m_max,
         count(*) - count(weather_code) AS weather_code
  FROM newest_rows
) UNPIVOT (n_null FOR column_name IN (date, city_id, temperature_2m_max, temperature_2m_min,
  precipitation_sum, precipitation_probability_max, wind_speed_10m_max, wind_gusts_10m_max,
  weather_code))
