-- uses: serving_rows
SELECT city_ascii, date, risk_score, risk_level FROM (
  SELECT *, row_number() OVER (PARTITION BY city_ascii
                               ORDER BY risk_score DESC NULLS LAST, date, city_id) AS rn
  FROM serving_rows) t
WHERE rn = 1
ORDER BY city_ascii
