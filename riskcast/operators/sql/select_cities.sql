-- uses: selected_cities
SELECT * FROM selected_cities
