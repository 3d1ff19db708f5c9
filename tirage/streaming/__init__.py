"""Structured Streaming jobs that keep sales aggregates and the workload report current."""
