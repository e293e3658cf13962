"""Predefined analyses over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables defined in ``sources.tables``. Analyses that run a write job send
its output to a new path in the shared directory, then read it back and return it.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds a
DuckDB reference query. It is written for clarity rather than scale, and the tests check the
function's output against it.
"""
