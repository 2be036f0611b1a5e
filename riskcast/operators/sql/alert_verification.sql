-- uses: scored_bronze, scored_reports
SELECT CAST(f.date - f.snapshot_date AS INTEGER) AS lead_days, count(*) AS n_pairs,
       count(*) FILTER (f.risk_level IN ('Eleve', 'Critique') AND o.risk_level IN ('Eleve', 'Critique')) AS hits,
       count(*) FILTER (f.risk_level NOT IN ('Eleve', 'Critique') AND o.risk_level IN ('Eleve', 'Critique')) AS misses,
       count(*) FILTER (f.risk_level IN ('Eleve', 'Critique') AND o.risk_level NOT IN ('Eleve', 'Critique')) AS false_alarms,
       hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
       avg(abs(f.risk_score - o.risk_score)) AS mean_abs_error
FROM scored_bronze f JOIN scored_reports o ON o.city_id = f.city_id AND o.date = f.date
WHERE f.date >= f.snapshot_date AND f.risk_score IS NOT NULL AND o.risk_score IS NOT NULL
GROUP BY 1
