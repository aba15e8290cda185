"""Service telemetry from spans: rates, latencies and call trees."""
