WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records
), paired AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_timestamp
    FROM records
)
SELECT topic, "partition", "offset", "timestamp", prev_timestamp,
       CAST(floor((epoch_us(prev_timestamp) - epoch_us("timestamp")) / 1000) AS BIGINT) AS back_ms
FROM paired
WHERE "timestamp" < prev_timestamp
