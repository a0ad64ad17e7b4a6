SELECT
    time_bucket(INTERVAL 5 MINUTES, coalesce(event_timestamp, ingest_ts)) AS window_start,
    CASE
        WHEN routed.route = 'invalid_schema' THEN 'invalid_schema'
        WHEN event_timestamp < time_bucket(INTERVAL 1 MINUTE, ingest_ts) + INTERVAL 1 MINUTE
            - INTERVAL 120 SECONDS THEN 'late_arrival'
        ELSE 'on_time'
    END AS route,
    count(*) AS stored_rows,
    count(*) AS logged_rows
FROM $routed_payments AS routed
GROUP BY 1, 2
