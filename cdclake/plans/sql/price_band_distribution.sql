SELECT CASE WHEN price < 10 THEN 'Low' WHEN price < 100 THEN 'Medium' ELSE 'High' END AS price_category,
       CAST(count(*) AS BIGINT) AS products, min(price) AS min_price, max(price) AS max_price
FROM db_products
GROUP BY 1
