SELECT unnest(['bronze', 'gateway_log']) AS sink, window_start, gateway AS label, total_payments AS row_count
FROM $message_metrics
UNION ALL
SELECT unnest(['dead_letters', 'dead_letter_log']), window_start, reason, event_count
FROM $rejected_message_counts
