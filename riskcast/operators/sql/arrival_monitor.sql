-- uses: all_classified
WITH r AS (
  SELECT s.file_name, s.fetched_at, date_trunc('hour', s.fetched_at) AS window_start,
         regexp_full_match(s.file_name, 'weather_[0-9]+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.json')
           AS is_json,
         TRY_CAST(regexp_extract(s.file_name, '^weather_([0-9]+)_', 1) AS BIGINT) AS city_id
  FROM forecast_snapshots s
)
SELECT r.window_start, count(*) AS n_rows, count(*) FILTER (WHERE r.is_json) AS n_json,
       count(*) FILTER (WHERE r.is_json AND c.reason IS NULL AND c.file_name IS NOT NULL)
         AS n_usable,
       count(DISTINCT r.city_id) FILTER (WHERE r.is_json) AS n_cities
FROM r LEFT JOIN all_classified c ON r.file_name = c.file_name AND r.fetched_at = c.fetched_at
GROUP BY r.window_start
ORDER BY r.window_start
