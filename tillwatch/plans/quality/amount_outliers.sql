WITH priced AS (
    SELECT *, cume_dist() OVER (PARTITION BY currency ORDER BY amount) AS reached
    FROM (SELECT DISTINCT * FROM payment_archive WHERE currency IS NOT NULL)
), quartiles AS (
    SELECT currency, min(amount) FILTER (reached >= 0.25) AS q1, min(amount) FILTER (reached >= 0.75) AS q3
    FROM priced
    GROUP BY currency
)
SELECT event_id, event_timestamp, gateway, currency, amount, q1, q3
FROM priced JOIN quartiles USING (currency)
WHERE amount < q1 - 3 * (q3::DECIMAL(28, 2) - q1) OR amount > q3 + 3 * (q3::DECIMAL(28, 2) - q1)
