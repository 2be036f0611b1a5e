-- uses: scored_bronze
SELECT city_id, date, snapshot_date, CAST(date - snapshot_date AS INTEGER) AS lead_days,
  temperature_2m_max - lag(temperature_2m_max) OVER w AS d_temperature_2m_max,
  precipitation_sum - lag(precipitation_sum) OVER w AS d_precipitation_sum,
  wind_gusts_10m_max - lag(wind_gusts_10m_max) OVER w AS d_wind_gusts_10m_max,
  risk_score - lag(risk_score) OVER w AS d_risk_score
FROM scored_bronze
WINDOW w AS (PARTITION BY city_id, date ORDER BY snapshot_date)
