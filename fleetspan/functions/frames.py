"""Helpers for common window frames."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rows_so_far(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def all_rows(window: WindowSpec) -> WindowSpec:
    """Set the frame to the whole partition, sharing one pass with the ordered window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
