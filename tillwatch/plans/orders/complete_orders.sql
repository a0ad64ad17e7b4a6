-- One row per order id: the earliest of its events that has no null field.
SELECT *
FROM order_archive
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_timestamp, event_id, event_type, customer_id, amount, currency, items_count
) = 1
