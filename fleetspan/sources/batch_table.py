"""An upsert sink backed by plain Parquet, for jobs that update a table in numbered batches."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Collection, Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from fleetspan.runtime import create_local_df
from fleetspan.sources import files

_MAX_PARTITIONS = 1 << 16
_PARTITION_COLUMN = "partition_no"


def range_partition_expr(key: str, width: int) -> Column:
    """Build a range partition expression of ``width`` consecutive keys, modulo the partition limit."""
    return pmod(floor(col(key) / width), lit(_MAX_PARTITIONS))


def hash_partition_expr(key: str, partitions: int = 16) -> Column:
    """Build a hash partition expression for integer keys with no meaningful order."""
    return pmod(xxhash64(col(key).cast("bigint")), lit(partitions))


class _BatchSegment(NamedTuple):
    """A directory holding the net changes of batches ``first`` to ``last``, inclusive."""

    first: int
    last: int


class BatchTable:
    """A keyed merge-on-read table stored as one Parquet segment (directory) per batch.

    A batch writes only the keys it changes, and readers take each key's rows from the latest batch
    containing that key. A segment becomes visible only once its write job commits, so an
    interrupted write leaves the previous version readable. Retrying a batch overwrites the earlier
    attempt.

    Compaction is tiered: every ``fold`` batches are compacted into one segment, every ``fold`` of
    those segments are compacted again, and so on. Read and write amplification therefore grow only
    logarithmically with the number of batches.

    If ``partition_by`` (an expression over the key columns) is set, each segment is partitioned
    and key lookups use partition pruning.

    Batch numbers must be consecutive. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Column | None = None,
        fold: int = 8,
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._partition = None if partition_by is None else zeroifnull(partition_by)
        self._fold = fold
        self._own = files.ManagedDirectories(spark)

    def next_batch(self) -> int:
        """Return the latest committed batch number plus one, or 0 for a new table."""
        segments = self._live_layers()
        return segments[0].last + 1 if segments else 0

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a given batch and filtered to ``keys``.

        ``keys`` has some or all of the key columns. It is evaluated twice for a partitioned table.
        """
        partitions = None if keys is None else self.partitions_of(keys)
        return self.read_partitions(partitions, before, keys)

    def partitions_of(self, keys: DataFrame) -> list[int] | None:
        """Return the partition numbers for ``keys``, or None if the table is unpartitioned."""
        if self._partition is None:
            return None
        return [
            partition_no
            for (partition_no,) in keys.select(self._partition).distinct().collect()
        ]

    def read_partitions(
        self,
        partitions: Collection[int] | None,
        before: int | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``read``, but scan only the given ``partitions`` (all of them if None)."""
        df = self._latest_rows(self._live_layers(before), partitions, keys)
        return df.filter("NOT _removed").drop("_removed")

    def written_in(self, batch: int) -> DataFrame:
        """Return the rows passed to ``upsert`` for the latest batch, including tombstones."""
        return self._scan([self._folder(_BatchSegment(batch, batch))]).drop(
            "_removed", "_batch"
        )

    def superseded_folders(self) -> list[str]:
        """Return the segment directories that new readers no longer use.

        A run deletes only the directories it wrote itself. The others are safe to delete once all
        earlier readers have finished.
        """
        live_segments = self._live_layers()
        covered_segments = (
            segment
            for segment in self._all_layers()
            if live_segments and segment.last <= live_segments[0].last
        )
        return [
            self._folder(segment)
            for segment in covered_segments
            if segment not in live_segments
        ]

    def upsert(self, df: DataFrame, batch: int, remove: Column | bool = False) -> None:
        """Replace all stored rows for the keys in ``df``, or delete them if ``remove`` is true."""
        self._fold_before(batch)
        self._write(df.withColumn("_removed", lit(remove)), _BatchSegment(batch, batch))

    def replace(self, df: DataFrame, batch: int) -> None:
        """Overwrite the entire table with ``df`` as of ``batch``."""
        self._discard_superseded()
        self._write(df.withColumn("_removed", lit(False)), _BatchSegment(0, batch))

    def _fold_before(self, batch: int) -> None:
        """Compact earlier segments when due. ``batch`` is excluded because it may be retried."""
        compaction_span = 1
        while batch and batch % (compaction_span * self._fold) == 0:
            compaction_span *= self._fold
        segments = [
            segment
            for segment in self._live_layers(batch)
            if segment.last >= batch - compaction_span
        ]
        if len(segments) > 1:
            self._discard_superseded()
            self._write(
                self._latest_rows(segments),
                _BatchSegment(segments[-1].first, batch - 1),
            )

    def _discard_superseded(self) -> None:
        """Delete directories written by this run that an earlier compaction superseded."""
        for segment_dir in self.superseded_folders():
            self._own.discard(segment_dir)

    def _folder(self, segment: _BatchSegment) -> str:
        return f"{self.path}/{segment.first:010d}-{segment.last:010d}"

    def _all_layers(self) -> list[_BatchSegment]:
        names = files.list_visible_names(self._spark, self.path)
        return [_BatchSegment(*map(int, name.split("-"))) for name in names]

    def _live_layers(self, before: int | None = None) -> list[_BatchSegment]:
        """Return the minimal set of committed segments that make up the table, newest first."""
        live_segments = []
        upper_bound = math.inf if before is None else before
        for segment in sorted(
            self._all_layers(), key=lambda segment: (-segment.last, segment.first)
        ):
            if segment.last < upper_bound and files.is_complete(
                self._spark, self._folder(segment)
            ):
                live_segments.append(segment)
                upper_bound = segment.first
        return live_segments

    def _partition_folders(
        self, segment: _BatchSegment, partitions: Collection[int] | None
    ) -> dict[str, str]:
        segment_dir = self._folder(segment)
        names = set(files.list_visible_names(self._spark, segment_dir))
        if partitions is not None:
            names &= {
                f"{_PARTITION_COLUMN}={partition_no}" for partition_no in partitions
            }
        return {name: f"{segment_dir}/{name}" for name in sorted(names)}

    def _scan(
        self, directories: Iterable[str], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self._schema}, _removed boolean, _batch bigint"
        if not (paths := list(directories)):
            return create_local_df(self._spark, [], schema)
        df = self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if keys is None:
            return df
        join_keys = [key for key in self._keys if key in keys.columns]
        return df.join(keys.select(join_keys), join_keys, "semi").select(df.columns)

    def _latest_rows(
        self,
        segments: Sequence[_BatchSegment],
        partitions: Collection[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        directories = map(self._folder, segments)
        if partitions is not None:
            partition_dirs = (
                self._partition_folders(segment, partitions).values()
                for segment in segments
            )
            directories = chain.from_iterable(partition_dirs)
        df = self._scan(directories, keys)
        if len(segments) > 1:
            latest_batch = F.max("_batch").over(Window.partitionBy(self._keys))
            df = df.withColumn("_latest", latest_batch).filter("_batch = _latest")
        return df.drop("_batch", "_latest")

    def _write(self, df: DataFrame, segment: _BatchSegment) -> None:
        output_df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self._schema)
            ),
            "_removed",
            lit(segment.last).cast("bigint").alias("_batch"),
        )
        writer = output_df.write
        if self._partition is not None:
            partitioned_df = output_df.withColumn(_PARTITION_COLUMN, self._partition)
            writer = partitioned_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).write.partitionBy(_PARTITION_COLUMN)
        segment_dir = self._own.claim(self._folder(segment))
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(
            segment_dir,
            mode=files.resolve_save_mode(self._spark, segment_dir, _PARTITION_COLUMN),
        )


class PartitionOverwriteTable(BatchTable):
    """A partitioned ``BatchTable`` in which each batch overwrites entire partitions.

    Writes are more expensive, but a read is a plain scan of each partition's latest directory.
    """

    def _latest_rows(
        self,
        segments: Sequence[_BatchSegment],
        partitions: Collection[int] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        latest_partition_dirs = ChainMap(
            *(self._partition_folders(segment, partitions) for segment in segments)
        )
        return self._scan(latest_partition_dirs.values(), keys).drop("_batch")
