WITH revisions AS (
    SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY window_start, gateway) AS is_final
    FROM gateway_metric_log
), refreshes AS (
    SELECT *, window_start + to_minutes(unnest([5, 10, 15, 20, 25, 30])) AS refresh_ts FROM revisions
)
SELECT refresh_ts, window_start, gateway, total_payments, total_amount, failure_rate, loaded_at, is_final
FROM refreshes
WHERE refresh_ts BETWEEN loaded_at AND (SELECT max(loaded_at) FROM gateway_metric_log)
QUALIFY row_number() OVER (PARTITION BY refresh_ts, window_start, gateway ORDER BY loaded_at DESC) = 1
