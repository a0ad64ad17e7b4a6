SELECT
    grain,
    date_trunc(grain, window_start) AS period_start,
    gateway,
    count(*) AS windows,
    count(*) FILTER (m.failure_rate >= 0.3 AND m.failure_rate < 0.5) AS amber_windows,
    count(*) FILTER (m.failure_rate >= 0.5) AS red_windows,
    sum(m.total_payments)::BIGINT AS total_payments,
    sum(m.successful_payments)::BIGINT AS successful_payments,
    sum(m.failed_payments)::BIGINT AS failed_payments,
    sum(m.total_amount) AS total_amount,
    sum(m.total_amount) / nullif(sum(m.total_payments), 0) AS avg_amount,
    sum(m.failed_payments) / nullif(sum(m.total_payments), 0) AS failure_rate
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM $latest_gateway_metrics) AS m
GROUP BY grain, period_start, gateway
