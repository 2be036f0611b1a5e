-- uses: serving_rows
SELECT city_ascii,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10e0 END AS risk_score_moyen
FROM (SELECT city_ascii, sum(CAST(risk_score * 10 AS BIGINT)) AS s, count(risk_score) AS n
      FROM serving_rows GROUP BY city_ascii) t
ORDER BY risk_score_moyen DESC NULLS LAST, city_ascii LIMIT 10
