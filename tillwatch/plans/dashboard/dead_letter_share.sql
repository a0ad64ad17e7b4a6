WITH counts AS (
    SELECT window_start, total_payments FROM $latest_gateway_metrics
    UNION ALL BY NAME SELECT window_start, reason, event_count FROM $latest_dead_letter_metrics
)
SELECT
    window_start,
    coalesce(sum(total_payments), 0)::BIGINT AS accepted,
    coalesce(sum(event_count) FILTER (reason = 'invalid_schema'), 0)::BIGINT AS invalid_schema,
    coalesce(sum(event_count) FILTER (reason = 'late_arrival'), 0)::BIGINT AS late_arrival,
    (invalid_schema + late_arrival) / nullif(accepted + invalid_schema + late_arrival, 0) AS rejected_share
FROM counts
GROUP BY window_start
