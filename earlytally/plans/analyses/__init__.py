"""Analyses beyond the dashboard: turnout, party split, timing and cycle-over-cycle change."""
