SELECT f.* EXCLUDE (run_date), f.run_date FROM forecasts f
WHERE NOT EXISTS (SELECT 1 FROM daily_batch b WHERE b.city_id = f.city_id AND b.date = f.date)
UNION ALL
SELECT coalesce(f.id, (SELECT coalesce(max(id), 0) FROM forecasts)
                    + row_number() OVER (PARTITION BY f.id IS NULL ORDER BY b.city_id, b.date)) AS id, b.*,
       CAST(TIMESTAMP '{run_ts}' AS TIMESTAMP) AS run_date
FROM daily_batch b LEFT JOIN forecasts f ON b.city_id = f.city_id AND b.date = f.date
