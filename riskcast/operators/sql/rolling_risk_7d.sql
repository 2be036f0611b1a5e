SELECT f.city_id, f.date,
       CASE WHEN count(g.risk_score) > 0
            THEN sum(CAST(g.risk_score * 10 AS BIGINT)) / (count(g.risk_score) * 10e0) END AS mean_7d,
       count(*) AS n_7d
FROM forecasts f
JOIN forecasts g ON g.city_id = f.city_id AND g.date BETWEEN f.date - 6 AND f.date
GROUP BY f.city_id, f.date
