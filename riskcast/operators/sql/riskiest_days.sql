SELECT date, days_ahead,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10e0 END
         AS risk_score_moyen_du_jour,
       nb_villes_a_risque
FROM (SELECT date, days_ahead, sum(CAST(risk_score * 10 AS BIGINT)) AS s, count(risk_score) AS n,
             count(*) FILTER (WHERE risk_level IN ('Eleve', 'Critique')) AS nb_villes_a_risque
      FROM forecasts GROUP BY date, days_ahead) t
ORDER BY risk_score_moyen_du_jour DESC NULLS LAST, date, days_ahead
