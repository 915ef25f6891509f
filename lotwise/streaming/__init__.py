"""Structured Streaming jobs that incrementally update tables as quotes, uploads and requests arrive."""
