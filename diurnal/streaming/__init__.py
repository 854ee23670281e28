"""File-source Structured Streaming jobs. Each can be stopped and restarted without losing or double-counting rows."""
