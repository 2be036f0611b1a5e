WITH scored AS (
  SELECT id, city_id, date,
    least(greatest((CAST(temperature_2m_max AS DOUBLE) - 33) / 12 * 100, CASE WHEN temperature_2m_max IS NOT NULL THEN 0 END),
          CASE WHEN temperature_2m_max IS NOT NULL THEN 100 END) AS heat,
    least(greatest(CAST(precipitation_sum AS DOUBLE) / 35 * 100, CASE WHEN precipitation_sum IS NOT NULL THEN 0 END),
          CASE WHEN precipitation_sum IS NOT NULL THEN 100 END) AS rain,
    least(greatest((CAST(wind_gusts_10m_max AS DOUBLE) - 30) / 50 * 100, CASE WHEN wind_gusts_10m_max IS NOT NULL THEN 0 END),
          CASE WHEN wind_gusts_10m_max IS NOT NULL THEN 100 END) AS wind,
    CAST(coalesce(map {0: 0, 1: 5, 2: 10, 3: 15, 45: 50, 48: 55, 51: 30, 53: 35, 55: 40, 56: 45, 57: 50,
      61: 40, 63: 55, 65: 70, 66: 60, 67: 75, 71: 30, 73: 40, 75: 50, 77: 35, 80: 45, 81: 55, 82: 70,
      85: 45, 86: 60, 95: 85, 96: 95, 99: 100}[CAST(weather_code AS INTEGER)], 10) AS DOUBLE) AS code
  FROM forecasts WHERE risk_level IN ('Eleve', 'Critique')
)
SELECT *, CASE WHEN heat IS NULL OR rain IS NULL OR wind IS NULL THEN 'missing'
               WHEN heat >= greatest(rain, wind, code) THEN 'heat'
               WHEN rain >= greatest(wind, code) THEN 'rain'
               WHEN wind >= code THEN 'wind' ELSE 'code' END AS driver
FROM scored
