"""Batch jobs that write their results. Paths can be on any file system that Spark supports."""
