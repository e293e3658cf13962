"""Fault injection for simulating a job crash at a specific upsert."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from fleetspan.sources.batch_table import BatchTable


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_upsert(
    table_name: str, batch: int, after_writing: bool = False
) -> Iterator[None]:
    """Raise ``Stopped`` just before or just after ``batch`` is upserted into ``table_name``."""
    original_upsert = BatchTable.upsert
    target_batch = batch

    def failing_upsert(table, rows, batch, *args, **kwargs):
        should_fail = batch == target_batch and table.path.endswith(f"/{table_name}")
        if after_writing or not should_fail:
            original_upsert(table, rows, batch, *args, **kwargs)
        if should_fail:
            raise Stopped

    with patch.object(BatchTable, "upsert", failing_upsert):
        yield
