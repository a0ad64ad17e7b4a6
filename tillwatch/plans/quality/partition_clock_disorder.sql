WITH steps AS (
    SELECT *, epoch_us(lag(ingest_ts) OVER by_offset) - epoch_us(ingest_ts) AS back_us
    FROM $decoded_messages
    WHERE topic <> 'dead_letters'
    WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT
    topic,
    msg_partition,
    count(*) AS messages,
    count(*) FILTER (back_us > 0) AS steps_back,
    coalesce(max(back_us) FILTER (back_us > 0), 0) AS max_step_back_us
FROM steps
GROUP BY ALL
