SELECT
    coalesce(o.order_id, p.order_id) AS order_id,
    o.event_id AS order_event_id,
    o.event_timestamp AS order_ts,
    o.amount AS order_amount,
    p.event_id AS payment_event_id,
    p.event_timestamp AS payment_ts,
    p.amount AS payment_amount,
    CASE
        WHEN p.order_id IS NULL THEN 'no_payment'
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN o.amount = p.amount AND o.currency IS NOT DISTINCT FROM p.currency THEN 'matched'
        ELSE 'mismatch'
    END AS outcome
FROM order_archive AS o
FULL JOIN payment_archive AS p
    ON o.order_id = p.order_id
    AND p.event_timestamp BETWEEN o.event_timestamp AND o.event_timestamp + INTERVAL 5 MINUTES
