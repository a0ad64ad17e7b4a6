SELECT
    gateway,
    lag(event_timestamp) OVER (PARTITION BY gateway ORDER BY event_timestamp) AS silence_start,
    event_timestamp AS silence_end,
    epoch_us(silence_end) - epoch_us(silence_start) AS silence_us
FROM payment_archive
QUALIFY silence_us > 900000000
