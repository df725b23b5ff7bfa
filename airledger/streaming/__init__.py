"""Structured Streaming jobs: the arrival ledger and the streaming reports."""
