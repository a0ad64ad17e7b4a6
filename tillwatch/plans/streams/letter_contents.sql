-- What the stream's dead letters hold, apart from the spelling of their JSON.
SELECT
    order_id AS letter_key, ingest_ts, reason, event_id, event_type,
    date_trunc('millisecond', event_timestamp) AS event_timestamp,
    payment_id, order_id, amount, currency, gateway, status, failure_reason
FROM $rejected_payments
