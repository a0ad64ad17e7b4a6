SELECT
    order_id, customer_id, event_timestamp,
    count(*) OVER recent AS recent_orders,
    (sum(items_count) OVER recent)::BIGINT AS recent_items
FROM $complete_orders
WINDOW recent AS (
    PARTITION BY customer_id ORDER BY event_timestamp RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW
)
QUALIFY recent_orders >= 5
