WITH graded AS (
    SELECT *, CASE WHEN failure_rate >= 0.5 THEN 'red' WHEN failure_rate >= 0.3 THEN 'amber' ELSE 'green' END AS level
    FROM $message_metrics
)
SELECT
    gateway,
    window_start,
    lag(level, 1, 'green') OVER (PARTITION BY gateway ORDER BY window_start) AS previous_level,
    level,
    total_payments,
    failure_rate
FROM graded
QUALIFY level <> previous_level
