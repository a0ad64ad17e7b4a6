WITH revisions AS (
    SELECT
        *,
        (window_end, total_payments, successful_payments, failed_payments, total_amount, avg_amount, failure_rate)
            AS measures,
        lag(measures) OVER (PARTITION BY window_start, gateway ORDER BY loaded_at) AS measures_before
    FROM gateway_metric_log
)
SELECT
    window_start::DATE AS window_date,
    count(*) AS rows_before,
    count(*) FILTER (measures IS DISTINCT FROM measures_before) AS rows_after,
    count(DISTINCT (window_start, gateway)) AS windows
FROM revisions
GROUP BY window_date
