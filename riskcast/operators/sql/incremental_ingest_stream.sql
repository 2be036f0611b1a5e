-- uses: scored_all_rows
SELECT city_id, date, snapshot_date, fetched_at, temperature_2m_max, temperature_2m_min,
       precipitation_sum, precipitation_probability_max, wind_speed_10m_max, wind_gusts_10m_max,
       weather_code, risk_score, risk_level
FROM (SELECT *, row_number() OVER (PARTITION BY city_id, date
                                   ORDER BY snapshot_date DESC, fetched_at DESC) AS rn
      FROM scored_all_rows) t
WHERE rn = 1
