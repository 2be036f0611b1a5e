SELECT * FROM serving_rows
WHERE date BETWEEN DATE '{view_date_from}' AND DATE '{view_date_to}'
  AND risk_level IN ({view_levels})
