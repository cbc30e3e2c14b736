"""A/B tests on session depth: planning from historical data, validity checks and results."""
