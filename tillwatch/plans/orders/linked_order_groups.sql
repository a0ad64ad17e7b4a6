WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.order_id, b.order_id AS peer
    FROM payment_archive AS a JOIN payment_archive AS b USING (payment_id)
), reachable AS (
    SELECT order_id, order_id AS other FROM payment_archive
    UNION SELECT r.order_id, l.peer FROM reachable AS r JOIN links AS l ON l.order_id = r.other
), members AS (
    SELECT order_id, min(other) AS group_id FROM reachable GROUP BY order_id
), sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT payment_id) AS group_payments
    FROM members JOIN payment_archive USING (order_id)
    GROUP BY group_id
)
SELECT order_id, group_id, group_orders, group_payments FROM members JOIN sizes USING (group_id)
