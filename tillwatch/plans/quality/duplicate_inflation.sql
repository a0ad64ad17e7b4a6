WITH both_ways AS (
    SELECT *, true AS is_stored FROM payment_archive
    UNION ALL SELECT DISTINCT *, false FROM payment_archive
)
SELECT
    event_timestamp::DATE AS event_date,
    gateway,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS distinct_rows,
    sum(CASE WHEN is_stored THEN amount ELSE -amount END)::DECIMAL(28, 2) AS excess_amount,
    count(*) FILTER (is_stored AND status = 'failure') / stored_rows AS stored_failure_rate,
    count(*) FILTER (NOT is_stored AND status = 'failure') / distinct_rows AS distinct_failure_rate
FROM both_ways
GROUP BY event_date, gateway
