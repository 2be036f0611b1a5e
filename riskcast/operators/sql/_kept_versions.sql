SELECT file_name, fetched_at, body, city_id, snapshot_date
FROM (
  SELECT file_name, fetched_at, body,
         TRY_CAST(regexp_extract(file_name, '^weather_([0-9]+)_', 1) AS BIGINT) AS city_id,
         TRY_CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE)
           AS snapshot_date,
         row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC) AS rn
  FROM forecast_snapshots
  WHERE regexp_full_match(file_name, 'weather_[0-9]+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.json')
) t
WHERE rn = 1 AND city_id IS NOT NULL AND snapshot_date IS NOT NULL
