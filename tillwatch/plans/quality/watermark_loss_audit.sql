WITH flows AS (
    SELECT
        *,
        CASE WHEN route = 'on_time' THEN 'payments' ELSE 'dead_letters' END AS flow,
        date_trunc('minute', ingest_ts) AS batch_start,
        time_bucket(INTERVAL 5 MINUTES, event_timestamp) + INTERVAL 5 MINUTES AS window_end
    FROM $routed_payments
    WHERE event_timestamp IS NOT NULL
), marked AS (
    SELECT
        *,
        max(event_timestamp) OVER earlier - INTERVAL 2 MINUTES AS watermark_ts,
        max(least(event_timestamp, ingest_ts)) OVER earlier - INTERVAL 2 MINUTES AS capped_ts
    FROM flows
    WINDOW earlier AS (
        PARTITION BY flow ORDER BY batch_start
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT
    flow,
    batch_start,
    count(*) AS messages,
    watermark_ts,
    count(*) FILTER (window_end <= watermark_ts) AS dropped,
    count(*) FILTER (window_end <= capped_ts) AS dropped_if_capped
FROM marked
GROUP BY ALL
