"""Individual pipeline steps, each run against a directory of source tables.

Use these to inspect intermediate results when debugging an unexpected value.
"""
