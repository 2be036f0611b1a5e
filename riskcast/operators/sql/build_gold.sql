-- uses: gold_rows
SELECT * FROM gold_rows
