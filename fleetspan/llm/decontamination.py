"""Detect and remove benchmark contamination in a corpus.

The benchmark's word n-grams are broadcast as a hash set, and each task scans its own texts with a
sliding window. Hash matches are verified word by word, so collisions cannot cause false positives.
Texts are tokenized with ``split_terms``, so matching ignores ASCII case and punctuation.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from fleetspan.llm.batches import (
    ArrayFunction,
    apply_sliced,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)
from fleetspan.llm.item_blocks import split_into_blocks
from fleetspan.llm.joins import salted_join
from fleetspan.llm.terms import Terms, split_terms
from fleetspan.llm.windows import WindowSet
from fleetspan.runtime import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20

_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64()))
)


def _split_on_matches(
    text: bytes, terms: Terms, word_slice: slice, is_hit: np.ndarray
) -> tuple[list, list[str]]:
    """Return a text's matched spans and the unmatched segments that contain at least one word."""
    word_bounds = np.flatnonzero(
        np.diff(is_hit[word_slice], prepend=False, append=False)
    )
    byte_spans = np.column_stack(
        [
            terms.starts[word_slice][word_bounds[::2]],
            terms.ends[word_slice][word_bounds[1::2] - 1],
        ]
    )
    segments = [
        text[start:end].decode()
        for start, end in pairwise([0, *byte_spans.ravel(), len(text)])
    ]
    char_offsets = list(accumulate(map(len, segments)))
    word_bounds = word_bounds.tolist()
    gaps = zip(
        [0, *word_bounds[1::2]], [*word_bounds[::2], word_slice.stop - word_slice.start]
    )
    clean_segments = [
        segment for segment, (start, end) in zip(segments[::2], gaps) if start < end
    ]
    return (
        list(
            zip(
                word_bounds[::2],
                word_bounds[1::2],
                char_offsets[::2],
                char_offsets[1::2],
            )
        ),
        clean_segments,
    )


def _build_scanner(item_ids: pa.Array, *parts) -> ArrayFunction:
    windows = WindowSet(*parts)

    def scan(batch: pa.StructArray) -> pa.StructArray:
        texts, previous_spans = batch.flatten()
        terms = split_terms(texts)
        matches = windows.find(terms)
        base_offsets = terms.bounds[pc.list_parent_indices(previous_spans).to_numpy()]
        starts, ends = (
            base_offsets + bound.to_numpy()
            for bound in previous_spans.flatten().flatten()[:2]
        )
        coverage_deltas = np.zeros(len(terms.values) + 1, np.int32)
        np.add.at(coverage_deltas, np.append(starts, matches.start), 1)
        np.add.at(coverage_deltas, np.append(ends, matches.start + matches.size), -1)
        is_hit = coverage_deltas[:-1].cumsum() > 0
        n_hit = np.diff(np.flatnonzero(is_hit).searchsorted(terms.bounds))

        spans = [[]] * len(texts)
        clean_segments = [None] * len(texts)
        for row in np.flatnonzero(n_hit).tolist():
            text = texts[row].as_buffer().to_pybytes()
            word_slice = slice(*terms.bounds[row : row + 2])
            spans[row], clean_segments[row] = _split_on_matches(
                text, terms, word_slice, is_hit
            )
        item_indices, offsets = windows.items_per_text(terms, matches)
        columns = {
            "n_words": np.diff(terms.bounds),
            "n_hit": n_hit,
            "spans": pa.array(spans, _SPANS_TYPE),
            "pieces": pa.array(clean_segments, pa.list_(pa.string())),
            "item_ids": pa.ListArray.from_arrays(offsets, item_ids.take(item_indices)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return scan


def _empty_spans() -> Column:
    return array().cast(from_arrow_type(_SPANS_TYPE))


def _scan_block(block_df: DataFrame, width: int, previous_spans: Column) -> Column:
    """Match ``text`` against one benchmark block. Counts and spans include ``previous_spans``."""
    item_ids, texts = (column.combine_chunks() for column in block_df.toArrow().columns)
    get_scanner = cache_per_worker(
        block_df.sparkSession,
        _build_scanner,
        item_ids,
        *WindowSet.of_items(texts, width),
    )
    schema = (
        f"n_words bigint, n_hit bigint, spans {from_arrow_type(_SPANS_TYPE).simpleString()}, "
        f"pieces array<string>, item_ids array<{block_df.schema['item_id'].dataType.simpleString()}>"
    )
    return apply_sliced(
        get_scanner, struct("text", previous_spans.alias("earlier")), schema
    )


def _with_previous_matches(
    df: DataFrame, blocks: list[DataFrame], width: int
) -> DataFrame:
    """Add the ``spans`` and ``item_ids`` matched by ``blocks``. Each pass materializes only matches."""
    keyed_df = df.withColumns(
        {"digest": sha2("text", 256), "task": spark_partition_id()}
    )
    block_match_dfs = (
        materialize(
            with_struct_fields(
                keyed_df.select("digest", "text"),
                _scan_block(block_df, width, _empty_spans()),
            )
            .where("n_hit > 0")
            .select("digest", "spans", "item_ids")
            .distinct()
        )
        for block_df in blocks
    )
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    matches_df = (
        reduce(DataFrame.union, block_match_dfs).groupBy("digest").agg(*agg_exprs)
    )
    return salted_join(
        materialize(keyed_df), matches_df, ["digest"], salt_by="task", how="left"
    )


def _scan_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its scan results in a ``found`` struct."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    *previous_blocks, last_block = split_into_blocks(benchmark_df, block_bytes)
    df = docs_df.select(sanitize_text().alias("text"), struct("*").alias("row"))
    spans = _empty_spans()
    item_ids = col("found.item_ids")
    if previous_blocks:
        df = _with_previous_matches(df, previous_blocks, width)
        spans = coalesce("spans", spans)
        item_ids = coalesce(concat("item_ids", item_ids), item_ids)
    scan_result = col("found").withField(
        "item_ids", sort_array(array_distinct(item_ids))
    )
    return df.withColumn("found", _scan_block(last_block, width, spans)).select(
        "row",
        scan_result.withField("contaminated", col("found.n_hit") > 0).alias("found"),
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where each row's text shares ``width`` consecutive words with a benchmark item's ``text``.

    Items shorter than ``width`` words must match in full, and items with no words are skipped. A
    word is a *hit* if any match covers it. The result has ``doc_id``, ``n_words``, ``n_hit``,
    ``contaminated``, the sorted matching ``item_ids``, and the ``spans`` of hit words, as word
    offsets (``first_word``, ``end_word``) and code point offsets (``start``, ``end``). End offsets
    are exclusive.

    Null and empty texts have no words, and long texts are never truncated. Rows are evaluated
    independently, so duplicate rows and null ids need no special handling. Benchmark rows with the
    same ``item_id``, including null, count as one item. Other columns are ignored and cannot cause
    name conflicts.

    A benchmark of up to ``block_bytes`` needs a single pass and no shuffle. Larger benchmarks need
    one pass per block plus a join. A block's hash set is about ten times the size of the block.
    """
    scanned_df = _scan_documents(
        docs_df.select("doc_id", "text"), benchmark_df, width, block_bytes
    )
    return scanned_df.select("row.doc_id", "found.*").drop("pieces")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    scanned_df = _scan_documents(docs_df, benchmark_df, width, block_bytes)
    return scanned_df.where("NOT found.contaminated").select("row.*")


def remove_contaminated_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove contaminated spans, splitting each affected text into its remaining segments.

    Each segment with at least one word becomes a row, with all other columns preserved. Segments
    are not concatenated, because the words on either side of a removed span could form a new
    matching n-gram. Clean rows are unchanged.
    """
    clean_segments = coalesce("found.pieces", array("row.text"))
    return (
        _scan_documents(docs_df, benchmark_df, width, block_bytes)
        .select("row", explode(clean_segments).alias("piece"))
        .select(col("row").withField("text", col("piece")).alias("row"))
        .select("row.*")
    )
