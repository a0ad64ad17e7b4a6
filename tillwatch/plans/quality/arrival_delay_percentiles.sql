WITH delays AS (
    SELECT
        gateway,
        date_trunc('hour', ingest_ts) AS hour_start,
        epoch_us(ingest_ts) - epoch_us(event_timestamp) AS delay_us
    FROM $valid_payments
), ranked AS (
    SELECT
        *,
        100 * count(*) OVER (PARTITION BY gateway, hour_start ORDER BY delay_us)
            // count(*) OVER (PARTITION BY gateway, hour_start) AS reached
    FROM delays
)
SELECT
    gateway,
    hour_start,
    count(*) AS payments,
    count(*) FILTER (delay_us > 120000000) AS late_payments,
    min(delay_us) FILTER (reached >= 50) AS p50_us,
    min(delay_us) FILTER (reached >= 95) AS p95_us,
    min(delay_us) FILTER (reached >= 99) AS p99_us,
    max(delay_us) AS max_us
FROM ranked
GROUP BY ALL
