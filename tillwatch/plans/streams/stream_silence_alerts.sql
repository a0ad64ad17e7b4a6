WITH pauses AS (
    SELECT
        *,
        lag(ingest_ts) OVER (PARTITION BY gateway ORDER BY ingest_ts)
            < ingest_ts - INTERVAL 15 MINUTES AS ends_a_silence
    FROM $on_time_payments
), numbered AS (
    SELECT *, count(*) FILTER (ends_a_silence) OVER (PARTITION BY gateway ORDER BY ingest_ts) AS spell
    FROM pauses
)
SELECT gateway, min(ingest_ts) AS active_since, max(ingest_ts) AS silent_since, count(*) AS payments
FROM numbered
GROUP BY gateway, spell
HAVING silent_since + INTERVAL 15 MINUTES < (SELECT max(ingest_ts) FROM payment_messages)
