SELECT 'db_users' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM db_users
UNION ALL SELECT 'db_products', CAST(count(*) AS BIGINT) FROM db_products
UNION ALL SELECT 'db_transactions', CAST(count(*) AS BIGINT) FROM db_transactions
UNION ALL SELECT 'csv_users', CAST(count(*) AS BIGINT) FROM csv_users
UNION ALL SELECT 'csv_products', CAST(count(*) AS BIGINT) FROM csv_products
UNION ALL SELECT 'csv_transactions', CAST(count(*) AS BIGINT) FROM csv_transactions
