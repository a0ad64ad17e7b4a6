WITH stored AS (
    SELECT 'payment_archive' AS store, order_id, event_timestamp AS row_time FROM payment_archive
    UNION ALL SELECT 'order_archive', order_id, event_timestamp FROM order_archive
    UNION ALL SELECT 'dead_letter_messages', order_id, ingest_ts FROM $parse_dead_letters
), judged AS (
    SELECT *, coalesce(
        CASE WHEN order_id IS NULL THEN row_time ELSE max(row_time) OVER (PARTITION BY order_id) END
            < TIMESTAMPTZ '2025-03-07 00:00:00+00',
        false
    ) AS is_expired
    FROM stored
)
SELECT
    store, row_time::TIMESTAMP::DATE AS row_date, count(*) AS rows_before,
    count(*) FILTER (is_expired) AS rows_deleted, count(*) FILTER (NOT is_expired) AS rows_after
FROM judged
GROUP BY 1, 2
