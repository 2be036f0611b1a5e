-- uses: kept_versions
WITH files AS (
  SELECT snapshot_date, file_name, json_extract(body, '$.daily') AS daily, json_extract(body, '$.daily_units') AS units
  FROM (SELECT * FROM kept_versions WHERE json_valid(body)) v
  WHERE json_type(body, '$.daily') = 'OBJECT'
), expected(field, unit) AS (
  VALUES ('time', 'iso8601'), ('temperature_2m_max', '°C'), ('temperature_2m_min', '°C'),
         ('precipitation_sum', 'mm'), ('precipitation_probability_max', '%'), ('wind_speed_10m_max', 'km/h'),
         ('wind_gusts_10m_max', 'km/h'), ('weather_code', 'wmo code')
), names AS (
  SELECT field FROM expected UNION SELECT unnest(json_keys(daily)) FROM files
), found AS (
  SELECT f.snapshot_date, n.field, list_contains(json_keys(f.daily), n.field) AS has,
    len(list_filter(CAST(json_extract(f.daily, '$."' || n.field || '"') AS VARCHAR[]), lambda x: x IS NOT NULL)) AS n_values,
    json_extract_string(f.units, '$."' || n.field || '"') AS unit, e.unit AS expected_unit
  FROM files f CROSS JOIN names n LEFT JOIN expected e ON e.field = n.field
)
SELECT snapshot_date, field, count(*) AS n_files, count(*) FILTER (NOT has) AS n_missing,
       count(*) FILTER (has AND coalesce(n_values, 0) = 0) AS n_empty,
       count(*) FILTER (has AND expected_unit IS NOT NULL AND unit IS DISTINCT FROM expected_unit) AS n_other_unit
FROM found GROUP BY ALL
