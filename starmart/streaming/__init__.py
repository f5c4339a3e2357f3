"""Structured Streaming ingests and live aggregates over file drops."""
