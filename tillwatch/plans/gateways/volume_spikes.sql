SELECT window_start, gateway, total_payments, coalesce(sum(total_payments) OVER half_hour, 0) / 6 AS baseline
FROM $latest_gateway_metrics
WINDOW half_hour AS (
    PARTITION BY gateway ORDER BY window_start
    RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 5 MINUTES PRECEDING
)
QUALIFY total_payments >= 50
    AND total_payments >= 2 * baseline
    AND window_start >= min(window_start) OVER (PARTITION BY gateway) + INTERVAL 30 MINUTES
