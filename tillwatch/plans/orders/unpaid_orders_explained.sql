WITH letters AS (
    SELECT * FROM $parse_dead_letters WHERE order_id IS NOT NULL
)
SELECT
    order_id, customer_id, amount, currency,
    CASE
        WHEN order_id IN (SELECT order_id FROM letters WHERE reason = 'late_arrival' AND status = 'success')
            THEN 'paid_late'
        WHEN order_id IN (SELECT order_id FROM letters WHERE reason = 'invalid_schema')
            THEN 'rejected_invalid'
        WHEN order_id IN (SELECT order_id FROM letters UNION SELECT order_id FROM payment_archive)
            THEN 'not_successful'
        ELSE 'never_attempted'
    END AS explanation
FROM $complete_orders
WHERE order_id NOT IN (SELECT order_id FROM payment_archive WHERE status = 'success')
