SELECT
    time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS window_start,
    currency,
    count(*) AS order_events,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(items_count)::BIGINT AS total_items,
    sum(amount)::DOUBLE / count(*) AS avg_amount
FROM $on_time_orders
GROUP BY ALL
