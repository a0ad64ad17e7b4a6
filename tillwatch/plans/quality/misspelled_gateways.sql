WITH spellings AS (
    SELECT
        lower(trim(gateway, ' ')) AS meant_gateway,
        gateway,
        count(*) AS payments,
        count(*) FILTER (status = 'failure') AS failures
    FROM payment_archive
    GROUP BY gateway
)
SELECT *, payments / sum(payments) OVER (PARTITION BY meant_gateway) AS hidden_share
FROM spellings
QUALIFY gateway <> meant_gateway
