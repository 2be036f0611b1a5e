-- uses: selected_cities
WITH j AS (
  SELECT f.*, s.admin_name FROM forecasts f LEFT JOIN (SELECT * FROM selected_cities QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1) s ON f.city_id = s.id
)
SELECT CASE grouping(admin_name, date) WHEN 0 THEN 'region_date' WHEN 1 THEN 'region'
            ELSE 'total' END AS group_level,
       admin_name, date, count(*) AS n_rows,
       count(*) FILTER (WHERE risk_level IN ('Eleve', 'Critique')) AS n_at_risk,
       CASE WHEN count(risk_score) > 0
            THEN sum(CAST(risk_score * 10 AS BIGINT)) / (count(risk_score) * 10e0) END AS mean_score
FROM j GROUP BY ROLLUP (admin_name, date)
