WITH loads AS (
  SELECT city_id, date, run_date FROM forecasts
  UNION
  SELECT city_id, date, run_date FROM forecast_loads
  WHERE (city_id, date) IN (SELECT (city_id, date) FROM forecasts)
)
SELECT city_id, date, run_date, CAST(row_number() OVER w AS INTEGER) AS load_no,
       CAST(date - CAST(run_date AS DATE) AS INTEGER) AS lead_days,
       (epoch_us(run_date) - epoch_us(lag(run_date) OVER w)) / 3.6e9 AS hours_since_previous,
       run_date = max(run_date) OVER (PARTITION BY city_id, date) AS is_latest
FROM loads WINDOW w AS (PARTITION BY city_id, date ORDER BY run_date)
