WITH slid AS (
    SELECT *, date_trunc('minute', event_timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM $on_time_payments
)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    gateway,
    count(*) AS total_payments,
    count(*) FILTER (status = 'failure') AS failed_payments,
    failed_payments / total_payments AS failure_rate
FROM slid
GROUP BY window_start, gateway
