WITH hits AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS window_start,
        gateway,
        order_id,
        max(event_timestamp) AS last_failure
    FROM payment_archive
    WHERE status = 'failure'
    GROUP BY ALL
), followed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM payment_archive AS p
        WHERE p.order_id = hits.order_id AND p.status = 'success' AND p.event_timestamp > hits.last_failure
    ) AS is_recovered
    FROM hits
)
SELECT
    window_start,
    gateway,
    failed_payments,
    count(DISTINCT order_id) AS affected_orders,
    count(DISTINCT customer_id) AS affected_customers,
    count(DISTINCT order_id) FILTER (is_recovered) AS recovered_orders
FROM followed
JOIN $gateway_metrics AS metrics USING (window_start, gateway)
LEFT JOIN order_archive USING (order_id)
WHERE 2 * failed_payments >= total_payments
GROUP BY ALL
