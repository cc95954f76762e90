"""Cleaning rules that parse raw lines, documents and records into typed rows.

The rules are DataFrame transformations, so batch and streaming jobs share the same logic.
"""
