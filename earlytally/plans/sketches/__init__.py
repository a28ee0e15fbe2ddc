"""Compact, mergeable sketches that answer count queries without rescanning the data."""
