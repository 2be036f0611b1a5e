-- uses: selection_rows
WITH cells AS (
  SELECT city_ascii, date,
         CASE WHEN count(risk_score) > 0
              THEN sum(CAST(risk_score * 10 AS BIGINT)) / (count(risk_score) * 10e0) END AS cell
  FROM selection_rows GROUP BY city_ascii, date
)
SELECT city_ascii, avg(cell) AS row_mean,
       CAST(row_number() OVER (ORDER BY round(avg(cell), 12) DESC NULLS LAST, city_ascii) AS INTEGER) AS row_rank
FROM cells GROUP BY city_ascii
