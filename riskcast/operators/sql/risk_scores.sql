-- uses: scored_bronze
SELECT city_id, snapshot_date, day_index, risk_score, risk_level FROM scored_bronze
