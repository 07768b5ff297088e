WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records
), grouped AS (
    SELECT topic, "partition", "offset",
           row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY topic, key, value) AS copies
    FROM records
)
SELECT topic, "partition", "offset", CAST(copies AS BIGINT) AS copies
FROM grouped
WHERE rn = 1
