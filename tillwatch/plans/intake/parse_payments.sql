SELECT
    msg_partition, msg_offset, ingest_ts, is_malformed,
    event_id, event_type, event_timestamp, payment_id, order_id,
    amount, currency, gateway, status, failure_reason
FROM $decoded_messages
WHERE topic = 'payments'
