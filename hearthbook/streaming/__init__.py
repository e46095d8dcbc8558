"""Structured Streaming jobs that incrementally update validation results, alerts and aggregates."""
