SELECT currency, CAST(count(*) AS BIGINT) AS rows, currency = 'USD' AS is_usd,
       CASE WHEN currency IS NULL THEN NULL ELSE regexp_full_match(currency, '[A-Z]{3}') END AS well_formed,
       upper(trim(currency)) AS canonical
FROM db_transactions
GROUP BY currency
