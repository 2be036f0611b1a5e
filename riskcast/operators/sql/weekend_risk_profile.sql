SELECT city_id,
       count(*) FILTER (WHERE is_weekend) AS n_weekend,
       count(*) FILTER (WHERE NOT is_weekend) AS n_weekday,
       CASE WHEN count(risk_score) FILTER (WHERE is_weekend) > 0
            THEN sum(CAST(risk_score * 10 AS BIGINT)) FILTER (WHERE is_weekend)
                 / (count(risk_score) FILTER (WHERE is_weekend) * 10e0) END AS mean_weekend,
       CASE WHEN count(risk_score) FILTER (WHERE NOT is_weekend) > 0
            THEN sum(CAST(risk_score * 10 AS BIGINT)) FILTER (WHERE NOT is_weekend)
                 / (count(risk_score) FILTER (WHERE NOT is_weekend) * 10e0) END AS mean_weekday
FROM forecasts GROUP BY city_id
