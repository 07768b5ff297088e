SELECT currency,
       CASE WHEN amount < 100 THEN 'Small' WHEN amount < 1000 THEN 'Medium' ELSE 'Large' END AS amount_category,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM db_transactions
GROUP BY 1, 2
