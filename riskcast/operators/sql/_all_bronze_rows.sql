SELECT city_id, snapshot_date, day_index,
       TRY_CAST(a_time[day_index + 1] AS DATE) AS date,
       a_tmax[day_index + 1] AS temperature_2m_max,
       a_tmin[day_index + 1] AS temperature_2m_min,
       a_rain[day_index + 1] AS precipitation_sum,
       a_prob[day_index + 1] AS precipitation_probability_max,
       a_wind[day_index + 1] AS wind_speed_10m_max,
       a_gust[day_index + 1] AS wind_gusts_10m_max,
       a_code[day_index + 1] AS weather_code,
       fetched_at
FROM (
  SELECT city_id, snapshot_date, fetched_at,
    CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS a_time,
    CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS a_tmax,
    CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS a_tmin,
    CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS a_rain,
    CAST(json_extract(body, '$.daily.precipitation_probability_max') AS INTEGER[]) AS a_prob,
    CAST(json_extract(body, '$.daily.wind_speed_10m_max') AS DOUBLE[]) AS a_wind,
    CAST(json_extract(body, '$.daily.wind_gusts_10m_max') AS DOUBLE[]) AS a_gust,
    CAST(json_extract(body, '$.daily.weather_code') AS INTEGER[]) AS a_code,
    CAST(unnest(range(CAST(n_days AS BIGINT))) AS INTEGER) AS day_index
  FROM all_classified
  WHERE reason IS NULL
) t
