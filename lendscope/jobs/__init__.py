"""Batch jobs that write their results as tables in an output directory.

A rerun overwrites the results, and an interrupted run leaves the previous results readable. Read an output
table with :func:`lendscope.sources.stored.read_stored_table`.
"""
