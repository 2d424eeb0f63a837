"""Telemetry jobs that analyze logs, lifecycle events and compute cost from the event table."""
