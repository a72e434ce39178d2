"""Structured Streaming jobs that maintain tables. Results are unaffected by arrival order, late data or restarts."""
