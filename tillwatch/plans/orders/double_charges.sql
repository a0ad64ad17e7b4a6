WITH charge AS (
    SELECT *
    FROM payment_archive
    WHERE status = 'success' AND payment_id IS NOT NULL AND currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, currency, payment_id ORDER BY event_timestamp, amount) = 1
)
SELECT
    order_id,
    currency,
    count(*) AS charges,
    sum(amount)::DECIMAL(28, 2) AS charged_amount,
    (sum(amount) - first(amount ORDER BY event_timestamp, payment_id))::DECIMAL(28, 2) AS excess_amount,
    min(event_timestamp) AS first_ts,
    max(event_timestamp) AS last_ts
FROM charge
GROUP BY order_id, currency
HAVING charges > 1
