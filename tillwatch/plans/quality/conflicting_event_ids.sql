SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT payment) AS variants,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [event_type]) > 1 THEN 'event_type' END,
        CASE WHEN count(DISTINCT [event_timestamp]) > 1 THEN 'event_timestamp' END,
        CASE WHEN count(DISTINCT [payment_id]) > 1 THEN 'payment_id' END,
        CASE WHEN count(DISTINCT [order_id]) > 1 THEN 'order_id' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [currency]) > 1 THEN 'currency' END,
        CASE WHEN count(DISTINCT [gateway]) > 1 THEN 'gateway' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT [failure_reason]) > 1 THEN 'failure_reason' END
    ) AS differing_fields,
    min(event_timestamp) AS first_ts,
    max(event_timestamp) AS last_ts
FROM payment_archive AS payment
GROUP BY event_id
HAVING variants > 1
