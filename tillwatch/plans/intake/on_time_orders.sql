SELECT * FROM $parse_orders WHERE is_valid AND event_timestamp >= ingest_ts - INTERVAL 120 SECONDS
