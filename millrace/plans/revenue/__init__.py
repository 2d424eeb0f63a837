"""Customer and revenue models built from ERP and CRM data, and reconciliation between the two systems."""
