"""Structured Streaming jobs that incrementally update tables in an output directory.

Every ``start_*`` function returns the running query. Without an ``interval`` it processes all available data and stops,
which suits scheduled runs; with one, such as ``"1 minute"``, it keeps running. When restarted on the same output
directory, it resumes without losing or duplicating rows. Results do not depend on arrival order or batch size.
"""
