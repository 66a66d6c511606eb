"""Structured Streaming jobs. Late rows are never dropped, and results do not depend on micro-batch boundaries or restarts."""
