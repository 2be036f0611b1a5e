-- uses: scored_all_rows
SELECT city_id, date, fetched_at AS first_alert_at, snapshot_date, risk_level
FROM (SELECT *, row_number() OVER (
        PARTITION BY city_id, date
        ORDER BY fetched_at, snapshot_date DESC,
                 CASE risk_level WHEN 'Critique' THEN 0 ELSE 1 END) AS rn
      FROM scored_all_rows WHERE risk_level IN ('Eleve', 'Critique')) t
WHERE rn = 1
