"""Data quality checks, check suites, source freshness and the input registry."""
