WITH pauses AS (
    SELECT
        *,
        lag(event_timestamp) OVER (PARTITION BY order_id ORDER BY event_timestamp)
            < event_timestamp - INTERVAL 5 MINUTES AS starts_anew
    FROM $on_time_payments
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY order_id ORDER BY event_timestamp) AS session_no
    FROM pauses
)
SELECT
    order_id,
    min(event_timestamp) AS first_ts,
    max(event_timestamp) AS last_ts,
    count(*) AS attempts,
    count(*) FILTER (status = 'failure') AS failures,
    bool_or(status = 'success') AS is_paid
FROM numbered
GROUP BY order_id, session_no
