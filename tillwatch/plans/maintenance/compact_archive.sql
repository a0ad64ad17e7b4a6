SELECT
    event_timestamp::DATE AS event_date,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    min(event_timestamp) AS first_ts,
    max(event_timestamp) AS last_ts
FROM (SELECT *, count(*) AS copies FROM payment_archive GROUP BY ALL)
GROUP BY event_date
