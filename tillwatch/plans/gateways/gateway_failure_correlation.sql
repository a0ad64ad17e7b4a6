WITH rates AS $latest_gateway_metrics
SELECT
    a.gateway AS gateway_a,
    b.gateway AS gateway_b,
    count(*) AS shared_windows,
    count(*) FILTER (a.failure_rate >= 0.5 AND b.failure_rate >= 0.5) AS both_red,
    CASE WHEN count(*) >= 3 AND count(DISTINCT a.failure_rate) > 1 AND count(DISTINCT b.failure_rate) > 1
        THEN round(corr(a.failure_rate, b.failure_rate), 8) END AS correlation
FROM rates AS a JOIN rates AS b ON a.window_start = b.window_start AND a.gateway < b.gateway
GROUP BY a.gateway, b.gateway
