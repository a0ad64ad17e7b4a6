"""Gateway incidents and trends."""
