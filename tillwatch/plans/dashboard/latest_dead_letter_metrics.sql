SELECT window_start, window_end, reason, event_count, loaded_at
FROM dead_letter_metric_log
QUALIFY row_number() OVER (PARTITION BY window_start, reason ORDER BY loaded_at DESC) = 1
