"""Parquet output tables that support reruns and retries after a failure without losing or duplicating rows."""
