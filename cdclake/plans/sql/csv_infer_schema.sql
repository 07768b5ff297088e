WITH cells AS (
    SELECT 'csv_users' AS table_name, 'name' AS column_name, CASE WHEN name IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE name END AS v FROM csv_users
    UNION ALL SELECT 'csv_users', 'email', CASE WHEN email IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE email END FROM csv_users
    UNION ALL SELECT 'csv_products', 'name', CASE WHEN name IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE name END FROM csv_products
    UNION ALL SELECT 'csv_products', 'price', CASE WHEN price IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE price END FROM csv_products
    UNION ALL SELECT 'csv_products', 'category', CASE WHEN category IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE category END FROM csv_products
    UNION ALL SELECT 'csv_transactions', 'user_id', CASE WHEN user_id IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE user_id END FROM csv_transactions
    UNION ALL SELECT 'csv_transactions', 'amount', CASE WHEN amount IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE amount END FROM csv_transactions
    UNION ALL SELECT 'csv_transactions', 'currency', CASE WHEN currency IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE currency END FROM csv_transactions
)
SELECT table_name, column_name,
       CASE WHEN count(v) = count(*) AND count(*) > 0
                 AND bool_and(v IS NULL OR regexp_full_match(v, ' *[+-]?[0-9]+ *')) THEN 'INTEGER'
            WHEN bool_and(v IS NULL OR regexp_full_match(v, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'DECIMAL(10,2)'
            WHEN count(v) = count(*) AND bool_and(v IS NULL OR lower(v) IN ('true', 'false')) THEN 'BOOLEAN'
            ELSE 'VARCHAR(255)' END AS sql_type
FROM cells
GROUP BY 1, 2
