"""Readers for the landed tables and the monthly file manifest."""
