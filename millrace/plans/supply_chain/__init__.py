"""Metrics, reports and CSV export and load jobs for orders, order lines and shipments."""
