"""Start-up analytics: companies, funding, acquisitions and staff data."""
