WITH offered AS (
    SELECT *, 'archive' AS origin FROM payment_archive
    UNION ALL
    SELECT
        event_id, event_type, event_timestamp, payment_id, order_id, amount, currency, gateway,
        status, failure_reason, CASE topic WHEN 'payments' THEN 'topic' ELSE 'letter' END
    FROM $decoded_messages
    WHERE topic <> 'orders'
), chosen AS (
    SELECT * FROM offered
    WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL AND order_id IS NOT NULL
        AND amount IS NOT NULL AND gateway IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY list_position(['archive', 'letter', 'topic'], origin), event_timestamp,
            event_type NULLS FIRST, payment_id NULLS FIRST, order_id, amount, currency NULLS FIRST,
            gateway, status, failure_reason NULLS FIRST
    ) = 1
), orders AS (
    SELECT * FROM order_archive WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT event_id, event_type, event_timestamp, order_id, customer_id, amount, currency, items_count
    FROM $parse_orders
    WHERE is_valid
)
SELECT
    p.*, o.customer_id, o.event_timestamp AS order_ts, o.amount AS order_amount,
    o.currency AS order_currency
FROM chosen AS p
LEFT JOIN orders AS o ON o.order_id = p.order_id AND o.event_timestamp <= p.event_timestamp
QUALIFY row_number() OVER (
    PARTITION BY p.event_id
    ORDER BY o.event_timestamp DESC, o.event_id, o.event_type, o.customer_id, o.amount, o.currency
) = 1
