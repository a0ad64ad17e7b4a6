SELECT
    time_bucket(INTERVAL 5 MINUTES, coalesce(event_timestamp, ingest_ts)) AS window_start,
    route,
    count(*) AS stored_rows,
    count(*) AS logged_rows
FROM $routed_payments
GROUP BY ALL
