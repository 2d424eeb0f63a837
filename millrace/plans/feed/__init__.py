"""Jobs that load the raw reseller feed into typed tables, with error logging."""
