"""Readers for stored tables, landed POS API pages and order spreadsheets."""
