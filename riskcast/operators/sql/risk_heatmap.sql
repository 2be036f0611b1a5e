-- uses: selection_rows
SELECT city_ascii, date,
       CASE WHEN count(risk_score) > 0
            THEN sum(CAST(risk_score * 10 AS BIGINT)) / (count(risk_score) * 10e0) END AS cell
FROM selection_rows GROUP BY city_ascii, date
