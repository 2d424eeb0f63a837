"""Manufacturing metrics: overall equipment effectiveness (OEE), deliveries, issues and materials."""
