WITH records AS (
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM topic_records
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM records
    WHERE key IS NOT NULL
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM ranked WHERE rn = 1 AND value IS NOT NULL
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp" FROM records WHERE key IS NULL
