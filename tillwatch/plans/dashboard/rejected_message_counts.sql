-- The final counts of the rejected payment messages.
SELECT
    time_bucket(INTERVAL 5 MINUTES, coalesce(event_timestamp, ingest_ts)) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    reason,
    count(*) AS event_count
FROM $rejected_payments
GROUP BY window_start, reason
