WITH placed AS (
    SELECT order_id, customer_id, event_timestamp AS order_ts
    FROM $parse_orders
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp, customer_id) = 1
), tried AS (
    SELECT order_id, count(*) AS tries, min(event_timestamp) FILTER (status = 'success') AS paid_ts
    FROM $valid_payments
    GROUP BY order_id
)
SELECT
    order_id, customer_id, order_ts, coalesce(tries, 0) AS attempts, paid_ts,
    CASE WHEN paid_ts IS NOT NULL THEN 'paid' WHEN tries > 0 THEN 'unpaid' ELSE 'unattempted' END AS order_state
FROM placed FULL JOIN tried USING (order_id)
