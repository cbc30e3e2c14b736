"""Mobile billing: audits, monthly usage, bills, incremental loads and tariff reports."""
