SELECT
    from_gateway,
    from_status,
    gateway AS to_gateway,
    count(*) AS retries,
    count(*) FILTER (status = 'success') AS recovered,
    recovered / retries AS recovery_rate
FROM $numbered_attempts
WHERE from_status IN ('failure', 'timeout')
GROUP BY from_gateway, from_status, gateway
