WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        gateway, window_start, failure_rate,
        (failed_payments - 0.3 * total_payments)::DECIMAL(28, 1) AS surplus,
        row_number() OVER (PARTITION BY gateway ORDER BY window_start) AS step
    FROM $latest_gateway_metrics
), followed AS (
    SELECT gateway, window_start, step, failure_rate AS smoothed_rate, greatest(surplus, 0) AS excess_failures
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT
        n.gateway, n.window_start, n.step,
        0.2 * n.failure_rate + 0.8 * f.smoothed_rate,
        greatest(f.excess_failures + n.surplus, 0)
    FROM followed AS f JOIN numbered AS n ON n.gateway = f.gateway AND n.step = f.step + 1
)
SELECT gateway, window_start, smoothed_rate, excess_failures, excess_failures >= 10 AS is_drifting
FROM followed
