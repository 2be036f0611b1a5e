-- uses: serving_rows
SELECT date, CAST(rank_in_date AS INTEGER) AS rank_in_date, city_id, city_ascii, risk_score,
       risk_level
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY risk_score DESC, city_id)
                AS rank_in_date
      FROM serving_rows WHERE risk_score IS NOT NULL) t
WHERE rank_in_date <= 3
