WITH sent AS (
    SELECT 'payments' AS topic, * FROM payment_messages
    UNION ALL BY NAME SELECT 'orders' AS topic, * FROM order_messages
), counted AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTES, ingest_ts) AS window_start,
        count(msg_key) OVER (PARTITION BY topic, msg_partition, window_start, msg_key) AS key_messages
    FROM sent
)
SELECT
    topic,
    msg_partition,
    window_start,
    count(*) AS messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (msg_key IS NULL) AS keyless_messages,
    count(DISTINCT msg_key) AS distinct_keys,
    max(key_messages) AS top_key_messages
FROM counted
GROUP BY ALL
