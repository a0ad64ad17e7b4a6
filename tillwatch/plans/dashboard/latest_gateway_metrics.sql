SELECT
    window_start, window_end, gateway, total_payments, successful_payments, failed_payments,
    total_amount, avg_amount, failure_rate, loaded_at
FROM gateway_metric_log
QUALIFY row_number() OVER (PARTITION BY window_start, gateway ORDER BY loaded_at DESC) = 1
