SELECT file_name, fetched_at, any_value(body) AS body,
       TRY_CAST(regexp_extract(file_name, '^weather_([0-9]+)_', 1) AS BIGINT) AS city_id,
       TRY_CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE)
         AS snapshot_date
FROM forecast_snapshots
WHERE regexp_full_match(file_name, 'weather_[0-9]+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.json')
GROUP BY file_name, fetched_at
HAVING city_id IS NOT NULL AND snapshot_date IS NOT NULL
