SELECT
    ['day_gateway', 'day', 'gateway', 'total'][grouping(event_date, gateway) + 1] AS grain,
    currency,
    event_date,
    gateway,
    count(*) AS attempts,
    count(*) FILTER (status = 'success') AS successes,
    count(*) FILTER (status = 'failure') AS failures,
    count(*) FILTER (status = 'timeout') AS timeouts,
    sum(amount)::DECIMAL(28, 2) AS attempted_amount,
    coalesce(sum(amount) FILTER (status = 'success'), 0)::DECIMAL(28, 2) AS collected_amount
FROM (SELECT *, event_timestamp::DATE AS event_date FROM payment_archive)
GROUP BY currency, CUBE (event_date, gateway)
