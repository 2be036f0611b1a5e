-- uses: classified_versions, selected_cities
WITH usable AS (
  SELECT DISTINCT city_id, snapshot_date FROM classified_versions WHERE reason IS NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))
              AS DATE) AS snapshot_date
  FROM usable
)
SELECT s.id AS city_id, s.city_ascii, d.snapshot_date
FROM selected_cities s, days d
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.city_id = s.id
                  AND u.snapshot_date = d.snapshot_date)
