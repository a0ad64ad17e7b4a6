WITH redeliveries AS (
    SELECT gateway, ingest_ts, lag(ingest_ts) OVER arrivals AS last_seen
    FROM $on_time_payments
    WINDOW arrivals AS (PARTITION BY event_id ORDER BY ingest_ts, msg_partition, msg_offset)
    QUALIFY last_seen IS NOT NULL
)
SELECT
    gateway,
    memory_seconds,
    count(*) FILTER (ingest_ts <= last_seen + to_seconds(memory_seconds)) AS caught,
    count(*) - caught AS missed
FROM (SELECT *, unnest([1, 10, 60, 120, 300, 3600]) AS memory_seconds FROM redeliveries)
GROUP BY gateway, memory_seconds
