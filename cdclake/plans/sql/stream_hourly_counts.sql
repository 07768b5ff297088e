WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records
)
SELECT topic, date_trunc('hour', "timestamp") AS window_start, CAST(count(*) AS BIGINT) AS records
FROM records
GROUP BY 1, 2
