WITH red AS (
    SELECT *, epoch(window_start) - 300 * row_number() OVER (PARTITION BY gateway ORDER BY window_start) AS streak
    FROM $latest_gateway_metrics
    WHERE failure_rate >= 0.5
)
SELECT
    gateway,
    min(window_start) AS incident_start,
    max(window_start) + INTERVAL 5 MINUTES AS incident_end,
    count(*) AS windows,
    sum(total_payments)::BIGINT AS total_payments,
    sum(failed_payments)::BIGINT AS failed_payments,
    max(failure_rate) AS peak_failure_rate
FROM red
GROUP BY gateway, streak
