SELECT
    msg_partition, msg_offset, ingest_ts, is_malformed,
    event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
        AND order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
        AND currency IS NOT NULL AND items_count IS NOT NULL AS is_valid,
    event_id, event_type, event_timestamp, order_id, customer_id, amount, currency, items_count
FROM $decoded_messages
WHERE topic = 'orders'
