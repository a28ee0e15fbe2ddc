"""Audits of source data and published reports for completeness, duplicates, timeliness and disclosure risk."""
