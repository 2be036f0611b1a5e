SELECT * EXCLUDE (_t, _p, _w, _c, _mean, _peak, _raw),
       CASE WHEN risk_score <= 25 THEN 'Faible' WHEN risk_score <= 50 THEN 'Modere'
            WHEN risk_score <= 75 THEN 'Eleve' ELSE 'Critique' END AS risk_level
FROM (
  SELECT *, CAST(printf('%.1f', _raw) AS DOUBLE) AS risk_score
  FROM (
    SELECT *,
      CASE WHEN _t IS NULL OR _p IS NULL OR _w IS NULL THEN NULL
           ELSE least(greatest(_mean, 0.6e0 * _peak + 0.4e0 * _mean), 100e0) END AS _raw
    FROM (
      SELECT *, ((_w * 0.35e0 + _p * 0.35e0) + _t * 0.15e0) + _c * 0.15e0 AS _mean,
             greatest(_t, _p, _w, _c) AS _peak
      FROM (
        SELECT *,
          CASE WHEN temperature_2m_max <= 33 THEN 0e0 WHEN temperature_2m_max >= 45 THEN 100e0
               ELSE (temperature_2m_max - 33e0) / 12e0 * 100e0 END AS _t,
          CASE WHEN precipitation_sum <= 0 THEN 0e0 WHEN precipitation_sum >= 35 THEN 100e0
               ELSE (precipitation_sum - 0e0) / 35e0 * 100e0 END AS _p,
          CASE WHEN wind_gusts_10m_max <= 30 THEN 0e0 WHEN wind_gusts_10m_max >= 80 THEN 100e0
               ELSE (wind_gusts_10m_max - 30e0) / 50e0 * 100e0 END AS _w,
          CASE weather_code
            WHEN 0 THEN 0e0 WHEN 1 THEN 5e0 WHEN 2 THEN 10e0 WHEN 3 THEN 15e0
            WHEN 45 THEN 50e0 WHEN 48 THEN 55e0
            WHEN 51 THEN 30e0 WHEN 53 THEN 35e0 WHEN 55 THEN 40e0 WHEN 56 THEN 45e0 WHEN 57 THEN 50e0
            WHEN 61 THEN 40e0 WHEN 63 THEN 55e0 WHEN 65 THEN 70e0 WHEN 66 THEN 60e0 WHEN 67 THEN 75e0
            WHEN 71 THEN 30e0 WHEN 73 THEN 40e0 WHEN 75 THEN 50e0 WHEN 77 THEN 35e0
            WHEN 80 THEN 45e0 WHEN 81 THEN 55e0 WHEN 82 THEN 70e0
            WHEN 85 THEN 45e0 WHEN 86 THEN 60e0
            WHEN 95 THEN 85e0 WHEN 96 THEN 95e0 WHEN 99 THEN 100e0
            ELSE 10e0 END AS _c
        FROM {source}
      ) a
    ) b
  ) c
) d
