WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records
    WHERE topic IN ('pg_server.public.products', 'pg_server.public.transactions', 'pg_server.public.users')
), starts AS (
    SELECT topic, "partition", min("offset") AS start_offset
    FROM records
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
    GROUP BY 1, 2
)
SELECT r.topic, r."partition", r."offset", r."timestamp"
FROM records r JOIN starts s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.start_offset
