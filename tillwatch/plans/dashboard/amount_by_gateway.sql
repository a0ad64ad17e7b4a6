SELECT
    window_start,
    any_value(total_amount) FILTER (gateway = 'stripe') AS stripe,
    any_value(total_amount) FILTER (gateway = 'paypal') AS paypal,
    any_value(total_amount) FILTER (gateway = 'mercadopago') AS mercadopago
FROM $recent_metrics
GROUP BY ALL
ORDER BY window_start
