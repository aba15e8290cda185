"""Household-finance marts, data quality checks, generated insights and service telemetry on PySpark."""

__version__ = "0.1.0"
