"""SparkSession setup, scratch storage for intermediate results, and partitioning helpers."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetspan.sources.files import ManagedDirectories

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Tables that grow with the input are counted first and broadcast only up to this row limit.
MAX_BROADCAST_ROWS = 1_000_000

# 1 MB of stored trace takes about 25 MB of memory in a task that sorts, explodes and groups it.
_STORED_BYTES_PER_TASK = 8 << 20
_MAX_SIZED_TASKS = 32_768
_UNKNOWN_BYTES = 2**63 - 1

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative fits and micro-batches rerun the same query plans. These settings improve codegen
    # cache reuse and reduce the overhead of building plans in Python.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_owner: ContextVar[ManagedDirectories | None] = ContextVar(
    "scratch_owner", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Any other session also works."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("fleetspan").config(map=options).getOrCreate()
    spark.conf.set(PARTITIONS_SETTING, get_shuffle_partitions(spark))
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. It is optional only in local mode,
    where it defaults to a temporary directory that is deleted when the process exits.
    """
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_checkpoint_dir()


@cache
def _local_checkpoint_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="fleetspan-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/fleetspan-{name}-{uuid.uuid4().hex}"
    managed_dirs = _scratch_owner.get()
    return managed_dirs.claim(path) if managed_dirs else path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the ``with`` block on exit.

    DataFrames may read that data lazily, so consume them or write them out inside the block.
    """
    managed_dirs = ManagedDirectories(spark)
    token = _scratch_owner.set(managed_dirs)
    try:
        yield
    finally:
        _scratch_owner.reset(token)
        managed_dirs.discard_all()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table that survives executor loss, and read it back.

    Unlike ``checkpoint``, this gives the planner accurate size statistics and column pruning.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. If it is already cached, leave it as is."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before work that is CPU-heavy for its input size.

    Adaptive query execution (AQE) sizes tasks by bytes and would coalesce such work into too few
    tasks. The keys are hashed first so that Spark does not optimize the shuffle away after an
    aggregation on the same keys.
    """
    return rows.repartition(target_task_count(rows.sparkSession), xxhash64(*keys))


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source tables from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def repartition_by_input_size(
    rows: DataFrame, *keys: str, weight: float = 1
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input size to limit task memory.

    AQE sizes tasks by compressed bytes and does not account for downstream row expansion.
    Windows and aggregations on the keys need no further shuffle. Use a higher ``weight`` for work
    that expands the input more than usual, and a lower one for lighter work.
    """
    num_partitions = min(
        math.ceil(weight * _estimate_input_bytes(rows) / _STORED_BYTES_PER_TASK),
        _MAX_SIZED_TASKS,
    )
    return rows.repartition(
        max(target_task_count(rows.sparkSession), num_partitions), *keys
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset in local mode, use one per core, not 200."""
    if _is_local_mode(spark) and not spark.conf.get(PARTITIONS_SETTING, None):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def target_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame (e.g. model parameters) that needs no Spark job to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
