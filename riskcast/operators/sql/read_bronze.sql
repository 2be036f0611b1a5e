-- uses: bronze_rows
SELECT * FROM bronze_rows
