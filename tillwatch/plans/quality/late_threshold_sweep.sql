WITH candidates AS (
    SELECT *, unnest([30, 60, 120, 300, 600, 3600]) AS threshold_seconds FROM $valid_payments
), decided AS (
    SELECT *, event_timestamp >= ingest_ts - to_seconds(threshold_seconds) AS is_kept FROM candidates
)
SELECT
    gateway,
    threshold_seconds,
    count(*) FILTER (NOT is_kept) AS late_payments,
    count(*) FILTER (is_kept) AS kept_payments,
    count(*) FILTER (is_kept AND status = 'failure') / nullif(kept_payments, 0) AS kept_failure_rate
FROM decided
GROUP BY gateway, threshold_seconds
