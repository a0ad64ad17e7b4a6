WITH counts AS (
    SELECT window_start, reason, event_count AS logged FROM $latest_dead_letter_metrics
    UNION ALL BY NAME SELECT window_start, reason, event_count AS stored FROM $dead_letter_metrics
)
SELECT
    window_start,
    reason,
    coalesce(max(logged), 0) AS logged_count,
    coalesce(max(stored), 0) AS stored_count,
    stored_count - logged_count AS unlogged_count
FROM counts
GROUP BY window_start, reason
