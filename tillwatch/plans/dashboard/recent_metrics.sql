SELECT *
FROM $latest_gateway_metrics
WHERE window_start >= (SELECT max(loaded_at) FROM gateway_metric_log) - INTERVAL 30 MINUTES
