SELECT * EXCLUDE (ingest_ts)
FROM $on_time_payments
WINDOW arrivals AS (PARTITION BY event_id ORDER BY ingest_ts, msg_partition, msg_offset)
QUALIFY coalesce(lag(ingest_ts) OVER arrivals < ingest_ts - INTERVAL 2 MINUTES, true)
