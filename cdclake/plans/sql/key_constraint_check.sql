WITH keyed AS (
    SELECT 'csv_users' AS table_name, file_name, CASE WHEN email IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE email END AS key_value FROM csv_users
    UNION ALL SELECT 'csv_products', file_name, CASE WHEN name IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE name END FROM csv_products
    UNION ALL SELECT 'csv_transactions', file_name, CASE WHEN user_id IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE user_id END FROM csv_transactions
)
SELECT table_name, file_name, key_value, CAST(count(*) AS BIGINT) AS lines
FROM keyed
GROUP BY 1, 2, 3
HAVING key_value IS NULL OR count(*) >= 2
