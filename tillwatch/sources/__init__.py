"""I/O for tables, topics, sinks and the shared working directory."""
