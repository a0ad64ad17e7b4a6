WITH members AS (
    SELECT
        msg_partition,
        msg_offset,
        lower(replace(unnest(json_keys(payload)), '_', '')) AS name,
        unnest(payload ->> '$.*') AS written
    FROM $decoded_messages
    WHERE topic = 'payments'
), lenient AS (
    SELECT
        msg_partition,
        msg_offset,
        any_value(written) FILTER (name = 'eventid') AS event_id,
        any_value(written) FILTER (name = 'eventtype') AS event_type,
        any_value(CASE
            WHEN written ~ '\d{13}' THEN epoch_ms(written::BIGINT)::TIMESTAMPTZ
            WHEN written ~ '\d{4}-\d\d-\d\d[T ].+' THEN TRY_CAST(written AS TIMESTAMPTZ)
        END) FILTER (name = 'eventtimestamp') AS event_timestamp,
        any_value(written) FILTER (name = 'paymentid') AS payment_id,
        any_value(written) FILTER (name = 'orderid') AS order_id,
        any_value(TRY_CAST(written AS DECIMAL(18, 2)))
            FILTER (name = 'amount' AND written ~ '-?\d+(\.\d+)?') AS amount,
        any_value(written) FILTER (name = 'currency') AS currency,
        any_value(written) FILTER (name = 'gateway') AS gateway,
        any_value(written) FILTER (name = 'status') AS status,
        any_value(written) FILTER (name = 'failurereason') AS failure_reason
    FROM members
    GROUP BY msg_partition, msg_offset
), repaired AS (
    SELECT
        msg_partition,
        msg_offset,
        ingest_ts,
        coalesce(s.event_id, l.event_id) AS event_id,
        coalesce(s.event_type, l.event_type) AS event_type,
        coalesce(s.event_timestamp, l.event_timestamp) AS event_timestamp,
        coalesce(s.payment_id, l.payment_id) AS payment_id,
        coalesce(s.order_id, l.order_id) AS order_id,
        coalesce(s.amount, l.amount) AS amount,
        coalesce(s.currency, l.currency) AS currency,
        coalesce(s.gateway, l.gateway) AS gateway,
        coalesce(s.status, l.status) AS status,
        coalesce(s.failure_reason, l.failure_reason) AS failure_reason,
        array_to_string([
            name FOR name IN json_keys(to_json(l))
            IF (to_json(s) ->> name) IS NULL AND (to_json(l) ->> name) IS NOT NULL
        ], ',') AS repaired_fields
    FROM $invalid_payments AS s JOIN lenient AS l USING (msg_partition, msg_offset)
)
SELECT *
FROM repaired
WHERE COLUMNS(['event_id', 'event_timestamp', 'order_id', 'amount', 'gateway', 'status']) IS NOT NULL
