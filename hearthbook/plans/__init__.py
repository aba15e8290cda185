"""Multi-step jobs that load, merge, rebuild and publish tables."""
