SELECT
    customer_id,
    currency,
    count(*) AS order_count,
    count(paid_ts) AS paid_orders,
    sum(amount)::DECIMAL(28, 2) AS ordered_amount,
    coalesce(sum(amount) FILTER (paid_ts IS NOT NULL), 0)::DECIMAL(28, 2) AS paid_amount,
    coalesce(sum(outcomes.attempts), 0)::BIGINT AS attempts,
    coalesce(sum(outcomes.failures), 0)::BIGINT AS failures,
    min(event_timestamp) AS first_order_ts,
    max(event_timestamp) AS last_order_ts
FROM $complete_orders AS placed
LEFT JOIN $order_outcomes AS outcomes USING (order_id)
GROUP BY customer_id, currency
