"""Sinks for published JSON reports, internal tables and incrementally updated tables."""
