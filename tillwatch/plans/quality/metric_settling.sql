SELECT
    gateway,
    window_start::DATE AS window_date,
    count(DISTINCT window_start) AS windows,
    count(DISTINCT (window_start, revision.loaded_at)) AS revisions,
    count(DISTINCT window_start) FILTER (newest.failure_rate >= 0.5) AS red_windows,
    count(DISTINCT window_start) FILTER (newest.failure_rate < 0.5 AND revision.failure_rate >= 0.5) AS false_alarms,
    max(epoch_us(newest.loaded_at) - epoch_us(newest.window_end)) AS max_settle_us
FROM gateway_metric_log AS revision
JOIN $latest_gateway_metrics AS newest USING (window_start, gateway)
GROUP BY ALL
