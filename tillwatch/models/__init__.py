"""Models trained on payment history. Spark aggregates the data; only parameters are collected."""
