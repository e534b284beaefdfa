"""Structured Streaming loads of order lines joined to their headers."""
