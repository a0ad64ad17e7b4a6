WITH checks AS (
    SELECT
        event_timestamp::DATE AS event_date,
        gateway NOT IN ('stripe', 'paypal', 'mercadopago') AS unlisted_gateway,
        status NOT IN ('success', 'failure', 'timeout') AS unknown_status,
        currency IS NULL OR currency NOT IN ('USD', 'CLP', 'EUR') AS unknown_currency,
        event_type IS DISTINCT FROM 'payment_attempted' AS wrong_event_type,
        payment_id IS NULL AS missing_payment_id,
        amount <= 0 AS amount_not_positive,
        status = 'failure' AND failure_reason IS NULL
            OR status <> 'failure' AND failure_reason IS NOT NULL AS reason_mismatch
    FROM payment_archive
)
SELECT event_date, rule_name, count(*) FILTER (is_broken) AS violations, count(*) AS checked_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (event_date)) INTO NAME rule_name VALUE is_broken)
GROUP BY ALL
