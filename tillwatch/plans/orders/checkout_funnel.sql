WITH progress AS (
    SELECT
        o.order_id,
        date_trunc('hour', o.event_timestamp) AS hour_start,
        o.currency,
        count(p.order_id) > 0 AS is_attempted,
        min(epoch_us(p.event_timestamp) - epoch_us(o.event_timestamp)) FILTER (p.status = 'success') AS wait_us
    FROM $complete_orders AS o
    LEFT JOIN payment_archive AS p ON p.order_id = o.order_id AND p.event_timestamp >= o.event_timestamp
    GROUP BY ALL
)
SELECT
    hour_start,
    currency,
    count(*) AS created,
    count(*) FILTER (is_attempted) AS attempted,
    count(wait_us) AS paid,
    count(*) FILTER (wait_us <= 300000000) AS paid_promptly,
    list(wait_us ORDER BY wait_us NULLS LAST)[(count(wait_us) + 1) // 2] AS median_wait_us
FROM progress
GROUP BY hour_start, currency
