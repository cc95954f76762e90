"""Estimation, forecasting and clustering models.

Like the analyses, each model takes a session and a source. Spark aggregates the data into the
summary statistics needed for the fit, and only those are processed in Python.
"""
