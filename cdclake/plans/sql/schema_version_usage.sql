WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM topic_records WHERE value IS NOT NULL
), framed AS (
    SELECT topic,
           CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
                THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS raw_id
    FROM records
), ids AS (
    SELECT topic, CAST(CASE WHEN raw_id >= 2147483648 THEN raw_id - 4294967296 ELSE raw_id END AS INTEGER) AS schema_id
    FROM framed
)
SELECT i.topic, i.schema_id, s.version, CAST(count(*) AS BIGINT) AS records
FROM ids i LEFT JOIN subject_schemas s ON s.schema_id = i.schema_id
GROUP BY 1, 2, 3
