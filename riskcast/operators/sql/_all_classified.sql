SELECT file_name, fetched_at, body, city_id, snapshot_date,
       CASE
         WHEN NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(body, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
         WHEN n_time IS NULL
           OR n_tmax <> n_time OR n_tmin <> n_time
           OR n_rain <> n_time OR n_prob <> n_time
           OR n_wind <> n_time OR n_gust <> n_time
           OR n_code <> n_time THEN 'unequal_arrays'
       END AS reason,
       n_time AS n_days
FROM (
  SELECT *,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.time') END AS n_time,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.temperature_2m_max') END AS n_tmax,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.temperature_2m_min') END AS n_tmin,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.precipitation_sum') END AS n_rain,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.precipitation_probability_max') END AS n_prob,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.wind_speed_10m_max') END AS n_wind,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.wind_gusts_10m_max') END AS n_gust,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.daily.weather_code') END AS n_code
  FROM all_versions
) t
