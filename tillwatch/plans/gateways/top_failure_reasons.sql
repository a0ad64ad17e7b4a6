WITH reasons AS (
    SELECT event_timestamp::DATE AS event_date, gateway, failure_reason, count(*) AS failures
    FROM payment_archive
    WHERE status = 'failure'
    GROUP BY ALL
)
SELECT
    event_date,
    gateway,
    (row_number() OVER (gateway_day ORDER BY failures DESC, failure_reason NULLS LAST))::INTEGER AS reason_rank,
    failure_reason,
    failures,
    failures / sum(failures) OVER gateway_day AS share
FROM reasons
WINDOW gateway_day AS (PARTITION BY event_date, gateway)
QUALIFY reason_rank <= 3
