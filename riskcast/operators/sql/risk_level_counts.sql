-- uses: gold_rows
SELECT risk_level, count(*) AS n FROM gold_rows GROUP BY risk_level ORDER BY n DESC, risk_level
