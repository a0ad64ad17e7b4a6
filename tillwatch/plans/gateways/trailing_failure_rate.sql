SELECT DISTINCT
    gateway,
    event_timestamp,
    count(*) OVER earlier AS prior_payments,
    count(*) FILTER (status = 'failure') OVER earlier AS prior_failures,
    prior_failures / nullif(prior_payments, 0) AS prior_failure_rate
FROM payment_archive
WINDOW earlier AS (
    PARTITION BY gateway ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
)
