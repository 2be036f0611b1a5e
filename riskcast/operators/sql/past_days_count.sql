-- uses: silver_rows
SELECT count(*) FILTER (WHERE date < DATE '{as_of}') AS n_past,
       count(*) FILTER (WHERE date >= DATE '{as_of}') AS n_kept
FROM silver_rows
