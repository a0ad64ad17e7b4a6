SELECT
    window_start, gateway, total_payments, failure_rate,
    CASE WHEN failure_rate >= 0.5 THEN 'red' WHEN failure_rate >= 0.3 THEN 'amber' ELSE 'green' END AS level
FROM $latest_gateway_metrics
