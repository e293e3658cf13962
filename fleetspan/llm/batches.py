"""Helpers for applying vectorised Python functions to a text column with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Peak memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 2 << 20
# Total budget for a Python worker's text-processing caches.
CACHE_BYTES = 32 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ROWS_PER_BATCH = 1024

Built = TypeVar("Built")
ArrayFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that computes ``factory(*args)`` once per Python worker and caches it.

    ``args`` are broadcast, so they must be plain data of bounded size, such as a vocabulary. A
    worker evicts the cached value on the first task that does not use it. The memory is freed
    immediately only if the value has no reference cycles.
    """
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["parts"])
        return cache["built"]

    return get_or_create


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each about ``slice_bytes`` in size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(values)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's zero-based offsets and a view of its data buffer."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which maps distinct integers to pseudorandom values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def apply_sliced(
    get_func: Callable[[], ArrayFunction], values: Column, schema: str
) -> Column:
    """Apply the function returned by ``get_func`` to ``values``, one slice at a time.

    Values must be non-null strings or binaries, or structs with one as their first field. Spark and
    the worker hold several copies of each batch, so ``BATCH_BYTES_SETTING`` is set to
    ``SLICE_BYTES`` unless the session already configures it.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(
                batch.field(0) if pa.types.is_struct(batch.type) else batch
            ):
                yield get_func()(batch[row_slice])
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    return arrow_udf(apply, schema).asNondeterministic()(values)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over ``df``, converting one row at a time to Python objects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        )
        results = (result for record in records for result in func(record))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any of the same name."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
