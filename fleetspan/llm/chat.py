"""Format conversations for training, escaping content to prevent turn injection."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetspan.llm.batches import sanitize_text
from fleetspan.llm.chat_grammar import ChatTemplate, Turn

_ROWS_PER_BATCH = 256
_TEXT_SCHEMA = (
    "part bigint, piece bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_FORMATTED_SCHEMA = (
    f"{_TEXT_SCHEMA}, n_turns bigint, n_escaped bigint, is_whole boolean"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 binary, loss_chars bigint, loss_sha256 binary, "
    "formatted_chars bigint"
)


def _iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def _map_partitions(df: DataFrame, transform, columns_ddl: str) -> DataFrame:
    """Stream each partition through ``transform``, which yields ``conv_id`` and ``columns_ddl``."""
    schema = StructType(
        [df.schema["conv_id"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        for chunk in _iter_chunks(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def _find_single_row_conversations(
    turns_df: DataFrame, turns_per_row: int
) -> DataFrame:
    """Return ``conv_id`` and ``part`` of conversations that fit in one row, without reading text."""
    fits_one_row = (F.min("part") == F.max("part")) & (count("*") <= turns_per_row)
    conversations_df = turns_df.groupBy("conv_id").agg(
        fits_one_row.alias("is_whole"), F.min("part").alias("part")
    )
    return conversations_df.where("is_whole")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_row: int = 64,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, validating by parsing the output.

    Each output row has the ``formatted`` text, ``loss_spans`` covering the text of
    ``trained_roles`` (in code points, end exclusive), ``n_turns`` and ``n_escaped``. A row holds at
    most ``turns_per_row`` turns, so very long conversations are spread across tasks. Concatenate
    the rows in ``part`` and ``piece`` order to get the full text. ``is_whole`` is true when a row
    contains an entire conversation with a non-null id.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicate rows become
    repeated turns, a null role or text is treated as empty, and rows with a null id form a single
    conversation. Long turns are never split or truncated. Other columns are ignored and cannot
    cause name conflicts.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        group_key = itemgetter("conv_id", "part", "is_whole")
        for (conv_id, part, is_whole), group in groupby(rows, group_key):
            turns = (Turn(row["role"], row["text"]) for row in group)
            for piece, chunk in enumerate(_iter_chunks(turns, turns_per_row)):
                formatted, parsed, n_escaped = template.render(chunk)
                loss_spans = [
                    span for turn, span, _ in parsed if turn.role in trained_roles
                ]
                yield conv_id, part, piece, formatted, loss_spans, len(
                    parsed
                ), n_escaped, bool(is_whole)

    part_col = coalesce(floor(col("turn") / turns_per_row), lit(2**63 - 1)).alias(
        "part"
    )
    content_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    bucketed_df = turns_df.select("conv_id", part_col, "turn", *content_cols)
    sorted_df = (
        bucketed_df.repartition("conv_id", "part")
        .join(
            _find_single_row_conversations(bucketed_df, turns_per_row),
            ["conv_id", "part"],
            "left",
        )
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    )
    return _map_partitions(sorted_df, render_partition, _FORMATTED_SCHEMA)


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the training input for validation against the source.

    The metrics are derived only from the formatted text and loss masks: ``n_turns``;
    ``turns_sha256``, over each role and text, both newline-terminated; ``loss_chars`` and
    ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``.

    Rows marked ``is_whole`` are hashed before the shuffle, so only the other rows have their text
    shuffled. Hashing is sequential, so each conversation's rows stream through a single task in
    constant memory.
    """

    def compute_digests(rows: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            text = row["formatted"]
            formatted_chars += len(text)
            for turn, _, _ in template.parse(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in row["loss_spans"]:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            n_turns,
            turns_hash.digest(),
            loss_chars,
            loss_hash.digest(),
            formatted_chars,
        )

    def hash_single_row_conversations(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            row_key = row["conv_id"], row["part"], row["piece"]
            if row["is_whole"]:
                yield *row_key, None, None, compute_digests([row])
            else:
                yield *row_key, row["formatted"], row["loss_spans"], None

    def hash_remaining_conversations(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first_row = next(group)
            precomputed = first_row["digests"]
            yield conv_id, *(
                precomputed.values()
                if precomputed
                else compute_digests(chain([first_row], group))
            )

    texts_df = formatted_df.select(
        "conv_id", "part", "piece", "formatted", "loss_spans", "is_whole"
    )
    sorted_df = (
        _map_partitions(
            texts_df,
            hash_single_row_conversations,
            f"{_TEXT_SCHEMA}, digests struct<{_DIGEST_SCHEMA}>",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    hex_cols = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return _map_partitions(
        sorted_df, hash_remaining_conversations, _DIGEST_SCHEMA
    ).withColumns(hex_cols)
