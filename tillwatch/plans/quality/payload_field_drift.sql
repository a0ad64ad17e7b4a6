WITH members AS (
    SELECT
        topic, ingest_ts,
        unnest(json_keys(payload)) AS field_name,
        unnest(json_type(payload, '$.*')) AS written_as
    FROM $decoded_messages
    WHERE topic <> 'dead_letters'
)
SELECT
    topic,
    field_name,
    CASE
        WHEN written_as = 'VARCHAR' THEN 'string'
        WHEN written_as IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(written_as)
    END AS json_type,
    field_name IN ('event_id', 'event_type', 'event_timestamp', 'order_id', 'amount', 'currency')
        OR topic = 'payments' AND field_name IN ('payment_id', 'gateway', 'status', 'failure_reason')
        OR topic = 'orders' AND field_name IN ('customer_id', 'items_count') AS is_declared,
    count(*) AS messages,
    min(ingest_ts) AS first_seen,
    max(ingest_ts) AS last_seen
FROM members
GROUP BY ALL
