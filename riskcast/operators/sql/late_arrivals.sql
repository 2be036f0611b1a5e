WITH v AS (
  SELECT DISTINCT file_name, fetched_at,
         CAST(regexp_extract(file_name, '^weather_([0-9]+)_', 1) AS BIGINT) AS city_id,
         TRY_CAST(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS DATE)
           AS snapshot_date
  FROM forecast_snapshots
  WHERE regexp_full_match(file_name, 'weather_[0-9]+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.json')
), seen AS (
  SELECT a.file_name, a.fetched_at, a.city_id, a.snapshot_date, max(b.snapshot_date) AS newest_seen
  FROM v a JOIN v b ON a.city_id = b.city_id AND b.fetched_at < a.fetched_at
  WHERE a.snapshot_date IS NOT NULL AND b.snapshot_date IS NOT NULL
  GROUP BY a.file_name, a.fetched_at, a.city_id, a.snapshot_date
)
SELECT file_name, fetched_at, city_id, snapshot_date, newest_seen
FROM seen WHERE newest_seen > snapshot_date
