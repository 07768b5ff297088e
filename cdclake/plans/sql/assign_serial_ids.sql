WITH lines AS (
    SELECT file_name, line_no, CASE WHEN name IN ('', 'NA', 'N/A', 'null', 'None') THEN NULL ELSE name END AS name
    FROM csv_products
), new AS (
    SELECT * FROM lines l
    WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM db_products p WHERE p.name = l.name)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY file_name, line_no) AS rn FROM new
)
SELECT CAST((SELECT max(id) FROM db_products) + row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS id,
       name, file_name, line_no
FROM firsts
WHERE rn = 1
