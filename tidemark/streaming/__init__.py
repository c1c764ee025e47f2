"""Structured Streaming jobs over station telemetry."""
