SELECT *, 'archive' AS origin FROM payment_archive
UNION ALL
SELECT
    event_id, event_type, event_timestamp, payment_id, order_id,
    amount, currency, gateway, status, failure_reason, 'replay'
FROM $parse_dead_letters
WHERE reason = 'late_arrival'
    AND event_id IS NOT NULL AND event_timestamp IS NOT NULL AND order_id IS NOT NULL
    AND amount IS NOT NULL AND gateway IS NOT NULL AND status IS NOT NULL
    AND event_id NOT IN (SELECT event_id FROM payment_archive)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_offset) = 1
