"""Readers for the input formats of the four data sources."""
