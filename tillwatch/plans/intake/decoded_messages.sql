-- The messages of all three topics with every declared field. `payload` is null unless it is a JSON object.
WITH messages AS (
    SELECT 'payments' AS topic, * FROM payment_messages
    UNION ALL BY NAME SELECT 'orders' AS topic, * FROM order_messages
    UNION ALL BY NAME SELECT 'dead_letters' AS topic, * FROM dead_letter_messages
), texts AS (
    SELECT *, TRY(decode(msg_value)) AS body FROM messages
), objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS payload
    FROM texts
)
SELECT
    topic, msg_partition, msg_offset, msg_key, msg_value, ingest_ts, payload,
    payload IS NULL AS is_malformed,
    payload ->> 'event_id' AS event_id,
    payload ->> 'event_type' AS event_type,
    CASE WHEN regexp_full_match(
        payload ->> 'event_timestamp', '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
    ) THEN TRY_CAST(payload ->> 'event_timestamp' AS TIMESTAMPTZ) END AS event_timestamp,
    payload ->> 'payment_id' AS payment_id,
    payload ->> 'order_id' AS order_id,
    payload ->> 'customer_id' AS customer_id,
    CASE WHEN json_type(payload, 'amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(payload ->> 'amount' AS DECIMAL(18, 2)) END AS amount,
    payload ->> 'currency' AS currency,
    CASE WHEN json_type(payload, 'items_count') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(payload ->> 'items_count' AS INTEGER) END AS items_count,
    payload ->> 'gateway' AS gateway,
    payload ->> 'status' AS status,
    payload ->> 'failure_reason' AS failure_reason,
    payload ->> 'reason' AS reason
FROM objects
