"""Dashboard reports, their underlying record-level tables and the daily refresh that publishes them."""
