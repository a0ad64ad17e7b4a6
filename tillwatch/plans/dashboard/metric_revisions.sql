WITH loaded AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS window_start,
        time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE AS loaded_at
    FROM $on_time_payments
)
SELECT DISTINCT
    window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    gateway,
    count(*) OVER so_far AS total_payments,
    count(*) FILTER (status = 'success') OVER so_far AS successful_payments,
    count(*) FILTER (status = 'failure') OVER so_far AS failed_payments,
    (sum(amount) OVER so_far)::DOUBLE AS total_amount,
    total_amount / total_payments AS avg_amount,
    failed_payments / total_payments AS failure_rate,
    loaded_at
FROM loaded
WINDOW so_far AS (PARTITION BY window_start, gateway ORDER BY loaded_at)
