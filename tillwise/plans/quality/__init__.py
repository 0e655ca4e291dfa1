"""Data quality: checks, reports and quarantine for the raw tables."""
