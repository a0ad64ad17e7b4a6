SELECT * EXCLUDE (route), route AS reason FROM $routed_payments WHERE route <> 'on_time'
