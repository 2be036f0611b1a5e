-- uses: store_rescored
SELECT id, city_id, date, stored_score, risk_score AS new_score, stored_level,
       risk_level AS new_level, CAST(n_diff AS INTEGER) AS n_diff
FROM store_rescored WHERE n_diff > 0
