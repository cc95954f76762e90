"""Analytical queries.

Each takes a session and a source (a directory of raw tables, a `Lake` or any other `Tables`) and
returns a DataFrame. Unless documented otherwise, strings are compared exactly, and null keys never
match in a join but do form a group in an aggregation.

The only join keys shared by the sources are country name and year, so a direct join fans out.
The queries pre-aggregate each source by country and year and then join the counts.
"""
