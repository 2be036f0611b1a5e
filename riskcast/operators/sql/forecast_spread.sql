-- uses: bronze_rows
SELECT city_id, date, count(*) AS n_snapshots,
       min(temperature_2m_max) AS tmax_min, max(temperature_2m_max) AS tmax_max,
       max(temperature_2m_max) - min(temperature_2m_max) AS tmax_spread,
       min(precipitation_sum) AS rain_min, max(precipitation_sum) AS rain_max,
       max(precipitation_sum) - min(precipitation_sum) AS rain_spread
FROM bronze_rows GROUP BY city_id, date
