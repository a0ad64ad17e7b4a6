SELECT
    window_start,
    any_value(total_payments) FILTER (gateway = 'stripe') AS stripe,
    any_value(total_payments) FILTER (gateway = 'paypal') AS paypal,
    any_value(total_payments) FILTER (gateway = 'mercadopago') AS mercadopago
FROM $recent_metrics
GROUP BY ALL
ORDER BY window_start
