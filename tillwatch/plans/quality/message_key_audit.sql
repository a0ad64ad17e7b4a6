WITH identified AS (
    SELECT
        *,
        date_trunc('hour', ingest_ts) AS hour_start,
        CASE topic WHEN 'payments' THEN order_id WHEN 'orders' THEN customer_id END AS id,
        count(DISTINCT msg_partition) OVER (PARTITION BY topic, hour_start, id) AS partitions_used
    FROM $decoded_messages
)
SELECT
    topic,
    hour_start,
    count(*) AS messages,
    count(*) FILTER (msg_key IS NULL) AS keyless_messages,
    count(*) FILTER (msg_key <> encode(id)) AS miskeyed_messages,
    count(DISTINCT id) AS ids,
    count(DISTINCT id) FILTER (partitions_used > 1) AS scattered_ids
FROM identified
WHERE id IS NOT NULL
GROUP BY ALL
