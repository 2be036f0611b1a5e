WITH r AS (
  SELECT city_id, date, risk_score FROM forecasts WHERE risk_level IN ('Eleve', 'Critique')
), g AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY date) AS INTEGER) AS grp
  FROM r
)
SELECT city_id, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days, max(risk_score) AS max_score
FROM g GROUP BY city_id, grp
