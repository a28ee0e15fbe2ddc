"""Structured Streaming jobs that update tables, reports and alerts as rows arrive."""
