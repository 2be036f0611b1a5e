SELECT c.city_ascii, c.lat, c.lng, c.population, f.date, f.temperature_2m_max,
       f.temperature_2m_min, f.precipitation_sum, f.wind_gusts_10m_max, f.weather_code,
       f.temperature_category, f.precipitation_category, f.wind_category, f.weather_category,
       f.risk_score, f.risk_level, f.day_of_week, f.is_weekend, f.days_ahead, f.city_id
FROM forecasts f
JOIN cities c ON c.id = f.city_id
