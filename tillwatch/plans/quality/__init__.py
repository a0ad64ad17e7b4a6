"""Audits of the topics, the archive and the metric logs."""
