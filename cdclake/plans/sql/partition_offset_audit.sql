WITH positions AS (
    SELECT topic, "partition", "offset", count(*) AS n, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS tomb
    FROM topic_records
    GROUP BY 1, 2, 3
)
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(tomb) AS BIGINT) AS tombstones
FROM positions
GROUP BY 1, 2
