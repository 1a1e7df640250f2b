"""Structured Streaming jobs that keep the marts and running totals current."""
