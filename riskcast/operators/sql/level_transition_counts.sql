-- uses: scored_bronze
SELECT previous_level, new_level,
       (CASE new_level WHEN 'Faible' THEN 0 WHEN 'Modere' THEN 1 WHEN 'Eleve' THEN 2 ELSE 3 END)
       > (CASE previous_level WHEN 'Faible' THEN 0 WHEN 'Modere' THEN 1 WHEN 'Eleve' THEN 2
          ELSE 3 END) AS escalated,
       count(*) AS n_changes
FROM (
  SELECT risk_level AS new_level,
         lag(risk_level) OVER (PARTITION BY city_id, date ORDER BY snapshot_date) AS previous_level
  FROM scored_bronze
) t
WHERE previous_level IS NOT NULL AND previous_level <> new_level
GROUP BY ALL
