SELECT
    msg_offset, ingest_ts, reason,
    event_id IS NOT NULL AND msg_offset > min(msg_offset) OVER (PARTITION BY msg_value) AS is_repeat,
    event_id, event_type, event_timestamp, payment_id, order_id,
    amount, currency, gateway, status, failure_reason
FROM $decoded_messages
WHERE topic = 'dead_letters'
