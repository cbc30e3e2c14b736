"""Data profiling and quality audits to run on the raw tables before cleaning."""
