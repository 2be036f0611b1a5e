SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, date
                               ORDER BY snapshot_date DESC, fetched_at DESC, day_index DESC) AS rn
  FROM bronze_rows
) t
WHERE rn = 1
