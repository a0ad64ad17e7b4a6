WITH reached AS (
    SELECT attempt_no, count(*) AS orders_reaching, count(*) FILTER (status = 'success') AS orders_paid
    FROM $numbered_attempts
    WHERE NOT was_paid
    GROUP BY attempt_no
)
SELECT
    *,
    orders_paid / orders_reaching AS success_rate,
    sum(orders_paid) OVER (ORDER BY attempt_no)
        / (SELECT count(DISTINCT order_id) FROM payment_archive) AS cumulative_paid_share
FROM reached
