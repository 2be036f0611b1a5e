-- uses: serving_rows
WITH pc AS (
  SELECT date, city_id,
         max(CASE WHEN risk_level IN ('Eleve', 'Critique') THEN 1 ELSE 0 END) AS risk,
         max(coalesce(CAST(population AS BIGINT), 0)) AS pop
  FROM serving_rows GROUP BY date, city_id
)
SELECT date, count(*) AS n_cities, count(*) FILTER (WHERE risk = 1) AS n_at_risk,
       CAST(coalesce(sum(pop) FILTER (WHERE risk = 1), 0) AS BIGINT) AS pop_at_risk,
       CASE WHEN sum(pop) <> 0 THEN coalesce(sum(pop) FILTER (WHERE risk = 1), 0) / sum(pop) END
         AS share
FROM pc GROUP BY date
