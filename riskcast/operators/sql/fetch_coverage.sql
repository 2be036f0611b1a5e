-- uses: classified_versions, selected_cities
WITH usable AS (
  SELECT DISTINCT city_id, snapshot_date FROM classified_versions WHERE reason IS NULL
), span AS (
  SELECT CAST(max(snapshot_date) - min(snapshot_date) + 1 AS DOUBLE) AS n FROM usable
), per_city AS (
  SELECT city_id, count(*) AS n_days, min(snapshot_date) AS first_day,
         max(snapshot_date) AS last_day
  FROM usable GROUP BY city_id
)
SELECT s.id AS city_id, s.city_ascii, coalesce(p.n_days, 0) AS n_days, p.first_day, p.last_day,
       coalesce(p.n_days, 0) / span.n AS share
FROM selected_cities s LEFT JOIN per_city p ON p.city_id = s.id, span
