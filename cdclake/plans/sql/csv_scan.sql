SELECT file_name, line_no,
       CASE WHEN name IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE name END AS name,
       CASE WHEN price IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE price END AS price,
       CASE WHEN category IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE category END AS category
FROM csv_products
