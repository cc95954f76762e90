"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job is defined by a function that takes a streaming DataFrame and a target and returns a
`StreamJob`. Late data is never dropped, and results do not depend on arrival order, batch size or
restarts. The one-off runners, which take only a session and a folder of raw tables, run a job over
all available data in scratch space and return the resulting table.
"""
