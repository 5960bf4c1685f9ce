"""Data quality checks for deliveries, feeds, curated tables and load logs."""
