WITH moments AS (
    SELECT
        gateway,
        window_start,
        total_payments - avg(total_payments) OVER history AS x,
        failure_rate - avg(failure_rate) OVER history AS y,
        var_samp(total_payments) OVER history AS xx,
        var_samp(failure_rate) OVER history AS yy,
        covar_samp(total_payments, failure_rate) OVER history AS xy,
        count(*) OVER history >= 5
            AND count(DISTINCT total_payments) OVER history > 1
            AND count(DISTINCT failure_rate) OVER history > 1
            AND abs(corr(total_payments, failure_rate) OVER history) <= 0.999 AS has_model
    FROM $latest_gateway_metrics
    WINDOW history AS (PARTITION BY gateway)
)
SELECT
    gateway,
    window_start,
    CASE WHEN has_model THEN (yy * x * x - 2 * xy * x * y + xx * y * y) / (xx * yy - xy * xy) END AS anomaly_score,
    coalesce(anomaly_score > 13.82, false) AS is_anomaly
FROM moments
