"""Batch jobs that read tables from a data directory and maintain tables in an output directory.

All jobs are idempotent: rerunning one, even after an interruption, does not lose or duplicate rows.
"""
