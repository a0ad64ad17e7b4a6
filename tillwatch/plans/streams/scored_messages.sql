SELECT msg_partition, msg_offset, event_id, status = 'failure' AS is_failure FROM $on_time_payments
