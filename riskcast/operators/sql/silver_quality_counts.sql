-- uses: silver_rows
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE temperature_2m_min > temperature_2m_max) AS n_min_above_max,
       count(*) FILTER (WHERE precipitation_sum < 0) AS n_negative_rain,
       count(*) FILTER (WHERE wind_speed_10m_max < 0) AS n_negative_wind,
       count(*) FILTER (WHERE city_ascii IS NULL) AS n_orphan
FROM silver_rows
