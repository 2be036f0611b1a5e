SELECT n.date, n.temperature_2m_max, n.temperature_2m_min, n.precipitation_sum,
       n.precipitation_probability_max, n.wind_speed_10m_max, n.wind_gusts_10m_max, n.weather_code,
       n.city_id, s.city_ascii, s.lat, s.lng, s.country, s.admin_name, s.population, n.snapshot_date
FROM newest_rows n
LEFT JOIN (SELECT * FROM selected_cities QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1) s ON n.city_id = s.id
