SELECT msg_partition, msg_offset, event_id, event_timestamp, route FROM $routed_payments
