-- The columns of the customer segments that do not depend on the clustering.
SELECT
    customer_id,
    count(*) AS order_count,
    avg(items_count) AS avg_items,
    count(paid_ts) / count(*) AS paid_share
FROM $complete_orders AS placed
LEFT JOIN $order_outcomes AS outcomes USING (order_id)
GROUP BY customer_id
