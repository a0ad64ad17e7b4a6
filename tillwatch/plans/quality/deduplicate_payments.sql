SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM payment_archive
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_timestamp, event_type NULLS FIRST, payment_id NULLS FIRST, order_id, amount,
        currency NULLS FIRST, gateway, status, failure_reason NULLS FIRST
) = 1
