"""Structured Streaming sync jobs over landed POS API pages."""
