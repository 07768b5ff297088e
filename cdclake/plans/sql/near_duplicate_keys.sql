WITH keys AS (
    SELECT 'db_users' AS table_name, email AS k FROM db_users
    UNION ALL
    SELECT 'db_products', name FROM db_products
), normalized AS (
    SELECT table_name, k,
           lower(regexp_replace(k, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS normalized_key
    FROM keys
)
SELECT table_name, normalized_key, CAST(count(DISTINCT k) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM normalized
GROUP BY 1, 2
HAVING count(DISTINCT k) >= 2
