SELECT weather_category, risk_level, count(*) AS n_rows
FROM forecasts GROUP BY weather_category, risk_level
