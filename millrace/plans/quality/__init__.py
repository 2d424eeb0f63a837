"""Data quality tests for the raw tables."""
