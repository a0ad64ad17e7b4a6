-- The distinct archive rows, each with its place among the attempts of its order.
SELECT
    *,
    row_number() OVER in_order AS attempt_no,
    lag(gateway) OVER in_order AS from_gateway,
    lag(status) OVER in_order AS from_status,
    count(*) FILTER (status = 'success')
        OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS was_paid
FROM (SELECT DISTINCT * FROM payment_archive)
WINDOW in_order AS (PARTITION BY order_id ORDER BY event_timestamp, event_id, status, gateway)
