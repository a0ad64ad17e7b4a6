WITH revisions AS (
    SELECT 'gateway_log' AS log_name, window_start, gateway AS label, loaded_at, total_payments AS new_count
    FROM gateway_metric_log
    UNION SELECT 'dead_letter_log', window_start, reason, loaded_at, event_count FROM dead_letter_metric_log
)
SELECT
    log_name, window_start, label, loaded_at,
    lag(loaded_at) OVER history AS previous_loaded_at,
    lag(new_count) OVER history AS previous_count,
    new_count
FROM revisions
WINDOW history AS (PARTITION BY log_name, window_start, label ORDER BY loaded_at)
QUALIFY new_count < previous_count
