WITH runs AS (
    SELECT
        *,
        count(*) FILTER (status <> 'failure')
            OVER (PARTITION BY gateway ORDER BY ingest_ts, msg_partition, msg_offset) AS run
    FROM $on_time_payments
)
SELECT
    msg_partition, msg_offset, gateway, event_id,
    min(ingest_ts) OVER in_run AS run_start_ts,
    ingest_ts AS alert_ts
FROM runs
WHERE status = 'failure'
WINDOW in_run AS (PARTITION BY gateway, run ORDER BY ingest_ts, msg_partition, msg_offset)
QUALIFY row_number() OVER in_run = 10
