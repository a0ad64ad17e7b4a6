WITH runs AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTES, event_timestamp) AS window_start,
        count(*) FILTER (status <> 'failure')
            OVER (PARTITION BY gateway, window_start ORDER BY event_timestamp, event_id, status) AS run
    FROM payment_archive
)
SELECT gateway, window_start, min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts, count(*) AS run_length
FROM runs
WHERE status = 'failure'
GROUP BY gateway, window_start, run
HAVING run_length >= 10
