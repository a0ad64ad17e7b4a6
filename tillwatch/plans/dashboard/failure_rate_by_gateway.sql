SELECT
    window_start,
    any_value(failure_rate) FILTER (gateway = 'stripe') AS stripe,
    any_value(failure_rate) FILTER (gateway = 'paypal') AS paypal,
    any_value(failure_rate) FILTER (gateway = 'mercadopago') AS mercadopago
FROM $recent_metrics
GROUP BY ALL
ORDER BY window_start
