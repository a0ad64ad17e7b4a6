SELECT
    time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    gateway,
    count(*) AS total_payments,
    count(*) FILTER (status = 'success') AS successful_payments,
    count(*) FILTER (status = 'failure') AS failed_payments,
    sum(amount)::DOUBLE AS total_amount,
    total_amount / total_payments AS avg_amount,
    failed_payments / total_payments AS failure_rate
FROM payment_archive
GROUP BY window_start, gateway
