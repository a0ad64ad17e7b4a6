SELECT
    coalesce(event_timestamp, ingest_ts)::DATE AS event_date,
    route,
    count(*) AS row_count,
    count(DISTINCT event_id) AS distinct_events,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM $routed_payments
GROUP BY ALL
