SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp"
FROM topic_records
WHERE topic IN ('pg_server.public.products', 'pg_server.public.transactions', 'pg_server.public.users')
