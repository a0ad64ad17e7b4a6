WITH firsts AS (
    SELECT window_start, gateway, min(loaded_at) AS first_loaded_at FROM gateway_metric_log GROUP BY ALL
)
SELECT newest.*, first_loaded_at
FROM $latest_gateway_metrics AS newest JOIN firsts USING (window_start, gateway)
