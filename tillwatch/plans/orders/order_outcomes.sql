SELECT
    order_id,
    count(*) AS attempts,
    count(*) FILTER (status = 'failure') AS failures,
    count(DISTINCT gateway) AS gateways,
    min(event_timestamp) AS first_ts,
    max(event_timestamp) AS last_ts,
    arg_max(status, attempt_no) AS last_status,
    arg_max(gateway, attempt_no) AS last_gateway,
    min(event_timestamp) FILTER (status = 'success') AS paid_ts
FROM $numbered_attempts
GROUP BY order_id
