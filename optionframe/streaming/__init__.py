"""Structured Streaming versions of request intake, request valuation and the
current-quote table."""
