SELECT * FROM weather_observations
QUALIFY row_number() OVER (PARTITION BY city_id, date ORDER BY reported_at DESC) = 1
