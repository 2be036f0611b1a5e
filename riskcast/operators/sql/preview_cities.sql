-- uses: selected_cities
SELECT * FROM selected_cities ORDER BY line_no LIMIT 5
