"""Warehouse layer: staging views, monthly marts, a per-user context table and the app's serving queries."""
