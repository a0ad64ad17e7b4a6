SELECT
    window_start,
    gateway,
    published.total_payments AS logged_total,
    published.failed_payments AS logged_failed,
    recounted.total_payments AS archived_total,
    recounted.failed_payments AS archived_failed,
    CASE
        WHEN archived_total IS NULL THEN 'log_only'
        WHEN logged_total IS NULL THEN 'archive_only'
        WHEN logged_total = archived_total AND logged_failed = archived_failed THEN 'equal'
        ELSE 'differs'
    END AS verdict
FROM $latest_gateway_metrics AS published
FULL JOIN $gateway_metrics AS recounted USING (window_start, gateway)
