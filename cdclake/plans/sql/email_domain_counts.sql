SELECT CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') = 0 THEN ''
            ELSE substr(email, strpos(email, '@') + 1) END AS email_domain,
       CAST(count(*) AS BIGINT) AS users
FROM db_users
GROUP BY 1
