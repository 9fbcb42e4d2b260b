"""Batch pipelines, with one package per subject area.

In each package, ``jobs`` holds the entry points that read inputs and write outputs, and the
regular modules hold DataFrame transformations. ``duckdb_sql`` provides plain SQL reference
implementations, which the tests compare the job results against.
"""
