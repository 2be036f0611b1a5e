-- uses: serving_rows
SELECT * EXCLUDE (city_id) FROM serving_rows
