SELECT * EXCLUDE (route) FROM $routed_payments WHERE route = 'invalid_schema'
