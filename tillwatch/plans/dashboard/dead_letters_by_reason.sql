SELECT
    window_start,
    any_value(event_count) FILTER (reason = 'invalid_schema') AS invalid_schema,
    any_value(event_count) FILTER (reason = 'late_arrival') AS late_arrival
FROM $latest_dead_letter_metrics
WHERE window_start >= (SELECT max(loaded_at) FROM dead_letter_metric_log) - INTERVAL 30 MINUTES
GROUP BY ALL
ORDER BY window_start
