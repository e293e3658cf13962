"""Writer and reader for a corpus stored as compressed token ids.

An output folder contains files in the ``token_shard`` format and a Parquet ``manifest`` that records
their order. Each task attempt writes to unique file names, and Spark commits the manifest rows of
only one attempt, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from fleetspan.functions.frames import preceding_rows_frame
from fleetspan.llm.batches import cache_per_worker, iter_slices, sanitize_text
from fleetspan.llm.token_shard import DocumentBatch, ShardReader, write_shard
from fleetspan.llm.vocabularies import (
    WORD_TOKENIZER_FILE,
    read_vocabulary,
    tokenizer_encoder,
)
from fleetspan.llm.words import build_id_lists, pack_token_ids
from fleetspan.runtime import target_task_count
from fleetspan.sources.files import exists, to_qualified_uri

_TOKENS_PER_READ = 1 << 21
_MANIFEST_SCHEMA = "task bigint, tokens_before bigint, file string, n_documents bigint, n_tokens bigint"


def _take_until_token_limit(
    batches: Iterator[DocumentBatch], tokens_per_file: int
) -> Iterator[DocumentBatch]:
    remaining_tokens = tokens_per_file
    while remaining_tokens > 0 and (batch := next(batches, None)):
        yield batch
        remaining_tokens -= len(batch[-1])


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str = WORD_TOKENIZER_FILE,
    percentile: float = 90.0,
    tokens_per_file: int = 1 << 26,
) -> None:
    """Encode each text, append ``end_id``, and write all token ids in ascending ``doc_id`` order.

    ``folder`` must not exist, and must be on a file system that PyArrow can reach from the
    executors. ``percentile`` determines each block's bit width. ``tokens_per_file`` is a soft limit:
    files roll over shortly after reaching it, and always at a document boundary.

    An empty or null text is written as just ``end_id``. Rows are not deduplicated. Null ids sort
    first, and rows that share an id are ordered by a hash of their text. A very long text is
    encoded in full and stays in one file. Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    uri = to_qualified_uri(spark, folder)
    get_encoder = cache_per_worker(spark, tokenizer_encoder, read_vocabulary(tokenizer))

    def encode_batch(batch: pa.RecordBatch) -> Iterator[DocumentBatch]:
        for row_slice in iter_slices(batch["text"]):
            ids = get_encoder()(batch["text"][row_slice])
            tokens = np.insert(
                ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id
            )
            yield batch["doc_id"][row_slice], pc.list_value_length(
                ids
            ).to_numpy() + 1, tokens

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        tokens_before = 0
        encoded_batches = chain.from_iterable(map(encode_batch, batches))
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = (
                f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.pfor"
            )
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as file:
                shard_batches = _take_until_token_limit(
                    chain([first_batch], encoded_batches), tokens_per_file
                )
                n_documents, n_tokens = write_shard(file, shard_batches, percentile)
            entry = {
                "task": partition_id,
                "tokens_before": tokens_before,
                "file": file_name,
            }
            counts = {"n_documents": n_documents, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist([entry | counts])
            tokens_before += n_tokens

    # Sort before encoding, or the range partitioner's sampling pass would also run the encoder.
    sort_keys = ["doc_id", xxhash64("text")]
    (
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(target_task_count(spark), *sort_keys)
        .sortWithinPartitions(sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``n_documents``, ``n_tokens`` and the global token offset ``start`` for each ``file``.

    The unpartitioned window only processes one row per write task.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    preceding_tokens = F.sum(F.sum("n_tokens")).over(
        preceding_rows_frame(Window.orderBy("task"))
    )
    task_offsets = manifest.groupBy("task").agg(
        zeroifnull(preceding_tokens).alias("offset")
    )
    start = (col("offset") + col("tokens_before")).alias("start")
    return manifest.join(task_offsets, "task").select(
        "file", "n_documents", "n_tokens", start
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each written document.

    ``start`` is the document's global token offset. ``token_ids`` are packed little-endian unsigned
    32-bit integers, and include the end id.
    """
    uri = to_qualified_uri(spark, folder)

    def read_documents(
        shard: ShardReader, shard_offset: int
    ) -> Iterator[pa.RecordBatch]:
        batch_starts = np.flatnonzero(
            np.diff(shard.bounds[:-1] // _TOKENS_PER_READ, prepend=-1)
        )
        for start, end in pairwise([*batch_starts.tolist(), len(shard.doc_ids)]):
            offsets = shard.bounds[start : end + 1]
            ids = build_id_lists(
                offsets - offsets[0], shard.tokens(offsets[0], offsets[-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pack_token_ids(ids),
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from read_documents(ShardReader(file), entry["start"])

    manifest = read_manifest(spark, folder).repartitionByRange(
        target_task_count(spark), "start"
    )
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
