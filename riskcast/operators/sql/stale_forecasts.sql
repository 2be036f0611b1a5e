-- uses: gold_rows
SELECT id, city_id, date, run_date, days_ahead
FROM forecasts f
WHERE date >= DATE '{as_of}'
  AND NOT EXISTS (SELECT 1 FROM gold_rows g WHERE g.city_id = f.city_id AND g.date = f.date)
