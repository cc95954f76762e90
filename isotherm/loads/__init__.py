"""Batch jobs that write to the lake.

Each module first defines its jobs, which take an input and a target. These are followed by trial
runs, which take only a session and a folder of raw tables, run a job against a scratch location and
return its output.
"""
