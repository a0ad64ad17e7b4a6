"""Window metrics, revision logs and dashboard panels."""
