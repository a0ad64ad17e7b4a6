WITH on_time AS (
    SELECT * FROM $routed_payments WHERE route = 'on_time'
), letters AS (
    SELECT * REPLACE (time_bucket(INTERVAL 1 MILLISECOND, event_timestamp) AS event_timestamp)
    FROM $routed_payments
    WHERE route = 'late_arrival' AND event_id NOT IN (SELECT event_id FROM on_time)
), recovered AS (
    SELECT * FROM letters
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_timestamp, event_type NULLS FIRST, payment_id NULLS FIRST, order_id, amount,
            currency NULLS FIRST, gateway, status, failure_reason NULLS FIRST
    ) = 1
)
SELECT
    time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    gateway,
    count(*) AS total_payments,
    count(*) FILTER (status = 'success') AS successful_payments,
    count(*) FILTER (status = 'failure') AS failed_payments,
    sum(amount)::DOUBLE AS total_amount,
    total_amount / total_payments AS avg_amount,
    failed_payments / total_payments AS failure_rate,
    count(*) AS bronze_rows,
    count(*) FILTER (route = 'late_arrival') AS recovered_payments
FROM (SELECT * FROM on_time UNION ALL SELECT * FROM recovered)
GROUP BY window_start, gateway
