WITH loads AS (
  SELECT * FROM forecast_loads
  QUALIFY row_number() OVER (PARTITION BY city_id, date, run_date) = 1
), told AS (
  SELECT *, concat_ws('|', coalesce(CAST(temperature_2m_max AS VARCHAR), '-'),
    coalesce(CAST(precipitation_sum AS VARCHAR), '-'), coalesce(CAST(wind_gusts_10m_max AS VARCHAR), '-'),
    coalesce(CAST(weather_code AS VARCHAR), '-'), coalesce(CAST(risk_score AS VARCHAR), '-'), risk_level) AS said
  FROM loads
), marked AS (
  SELECT *, lag(said) OVER (PARTITION BY city_id, date ORDER BY run_date) IS DISTINCT FROM said AS fresh FROM told
), numbered AS (
  SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY city_id, date ORDER BY run_date) AS version FROM marked
), grouped AS (
  SELECT city_id, date, version, min(run_date) AS valid_from, count(*) AS n_loads,
    any_value(temperature_2m_max) AS temperature_2m_max, any_value(precipitation_sum) AS precipitation_sum,
    any_value(wind_gusts_10m_max) AS wind_gusts_10m_max, any_value(weather_code) AS weather_code,
    any_value(risk_score) AS risk_score, any_value(risk_level) AS risk_level
  FROM numbered GROUP BY ALL
)
SELECT city_id, date, valid_from, lead(valid_from) OVER (PARTITION BY city_id, date ORDER BY version) AS valid_to,
       n_loads, temperature_2m_max, precipitation_sum, wind_gusts_10m_max, weather_code, risk_score, risk_level
FROM grouped
