SELECT
    * EXCLUDE (is_malformed),
    CASE
        WHEN event_id IS NULL OR event_timestamp IS NULL OR order_id IS NULL
            OR amount IS NULL OR gateway IS NULL OR status IS NULL THEN 'invalid_schema'
        WHEN event_timestamp < ingest_ts - INTERVAL 120 SECONDS THEN 'late_arrival'
        ELSE 'on_time'
    END AS route
FROM $parse_payments
