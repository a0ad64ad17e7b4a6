SELECT * EXCLUDE (msg_partition, msg_offset, ingest_ts) FROM $on_time_payments
