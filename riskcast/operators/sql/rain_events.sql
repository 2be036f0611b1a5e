-- uses: selection_rows
SELECT city_ascii, date, precipitation_sum FROM selection_rows WHERE precipitation_sum > 0
