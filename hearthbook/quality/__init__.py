"""Data quality checks: find the rows that violate a rule and report on check suites."""
