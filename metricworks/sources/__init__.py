"""Read declared inputs, load CSV and ZIP deliveries, and publish tables and reports."""
