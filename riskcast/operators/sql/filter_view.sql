-- uses: selection_rows
SELECT * EXCLUDE (city_id) FROM selection_rows
