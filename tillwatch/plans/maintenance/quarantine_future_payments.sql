SELECT
    msg_partition, msg_offset, ingest_ts, event_id, gateway, event_timestamp,
    epoch_us(event_timestamp) - epoch_us(ingest_ts) AS lead_us
FROM $valid_payments
WHERE lead_us > 120000000
