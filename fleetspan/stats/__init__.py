"""Domain-independent distributed statistics.

Fitting functions are eager: calling them triggers Spark jobs. They collect a fixed number of values
to the driver, regardless of the row count.
"""
