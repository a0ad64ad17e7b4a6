WITH fates AS (
    SELECT event_timestamp, 'existing' AS fate FROM payment_archive
    UNION ALL
    SELECT
        event_timestamp,
        CASE WHEN row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, msg_partition, msg_offset) = 1
            AND event_id NOT IN (SELECT event_id FROM payment_archive) THEN 'inserted' ELSE 'skipped' END
    FROM $on_time_payments
)
SELECT
    event_timestamp::DATE AS event_date,
    count(*) FILTER (fate = 'existing') AS existing_rows,
    count(*) FILTER (fate = 'inserted') AS inserted_rows,
    count(*) FILTER (fate = 'skipped') AS skipped_rows,
    count(*) FILTER (fate <> 'skipped') AS final_rows
FROM fates
GROUP BY event_date
