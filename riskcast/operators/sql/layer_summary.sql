-- uses: classified_versions, silver_rows, gold_rows, daily_batch, selected_cities
SELECT 'bronze' AS layer, count(*) AS n_rows, count(DISTINCT city_id) AS n_cities
FROM classified_versions
UNION ALL SELECT 'quarantined', count(*), count(DISTINCT city_id)
FROM classified_versions WHERE reason IS NOT NULL
UNION ALL SELECT 'silver', count(*), count(DISTINCT city_id) FROM silver_rows
UNION ALL SELECT 'orphan', count(*), count(DISTINCT city_id) FROM silver_rows
WHERE city_ascii IS NULL
UNION ALL SELECT 'gold', count(*), count(DISTINCT city_id) FROM gold_rows
UNION ALL SELECT 'loaded', count(*), count(DISTINCT city_id) FROM daily_batch
UNION ALL SELECT 'selected', count(*), count(DISTINCT id) FROM selected_cities
