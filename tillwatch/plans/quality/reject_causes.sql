WITH causes AS (
    SELECT
        ingest_ts,
        CASE WHEN is_malformed THEN 'malformed' ELSE concat_ws(
            ',',
            CASE WHEN amount IS NULL THEN 'amount' END,
            CASE WHEN event_id IS NULL THEN 'event_id' END,
            CASE WHEN event_timestamp IS NULL THEN 'event_timestamp' END,
            CASE WHEN gateway IS NULL THEN 'gateway' END,
            CASE WHEN order_id IS NULL THEN 'order_id' END,
            CASE WHEN status IS NULL THEN 'status' END
        ) END AS cause
    FROM $parse_payments
)
SELECT
    cause,
    count(*) AS messages,
    count(*) / sum(count(*)) OVER () AS share,
    min(ingest_ts) AS first_seen,
    max(ingest_ts) AS last_seen
FROM causes
WHERE cause <> ''
GROUP BY cause
