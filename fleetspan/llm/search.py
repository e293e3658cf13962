"""Ranked lexical search using integer BM25 over K2-treaps of term-document matrices.

The index is a table with one row per *shard*. A shard covers a few megabytes of documents and
stores a matrix with terms as rows, documents as columns and saturated term frequencies as values.
A term's IDF weight scales its whole row, so it is applied at query time and indexing needs no
shuffle.

Given N documents with at least one term and L terms in total, each query term adds
``w * (10**9 * tf // (1000 * tf + 12 * m))`` to the score of a document of n terms. Here
``m = 75 + 25 * n * N // L``, tf is the term frequency, and
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for a term with document frequency df. This is
BM25 with k1 = 1.2 and b = 0.25, and the score does not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    row_number,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetspan.llm.batches import SLICE_BYTES, apply_sliced, iter_slices, sanitize_text
from fleetspan.llm.item_blocks import split_into_blocks
from fleetspan.llm.k2_treap import TopKHits, Treap
from fleetspan.llm.pfor import compress, decompress
from fleetspan.llm.terms import split_terms
from fleetspan.runtime import materialize

# ``terms`` is the space-separated term of each matrix row; ``holders`` is its document frequency.
_SHARD_SCHEMA = pa.schema(
    {
        "n_documents": pa.int64(),
        "terms": pa.string(),
        "holders": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "side": pa.int64(),
        "cells": pa.list_(pa.binary()),
    }
)
# Queries share a treap traversal while their terms times the shard's documents stay below this.
_GRID_PER_DESCENT = 1 << 21
_MERGE_GROUPS = 256
# Shard rows are large. By default the Parquet writer would buffer 100 of them, plus copies of some.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as integers: k1 in tenths and b in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def damping(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the half-saturation term frequency, in thousandths, for each document length."""
        b = self.b_percent
        length_norms = (
            100 - b + b * length * n_documents // n_terms for length in lengths.tolist()
        )
        return self.k1_tenths * np.fromiter(length_norms, np.int64)


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the text index, term index and count of each (text, term) pair."""
    terms = split_terms(texts)
    encoded = terms.values.dictionary_encode()
    pairs, counts = np.unique(
        terms.owners() << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term, and the total number of terms."""

    def compute_lengths(values: pa.Array) -> pa.Array:
        return pa.array(np.diff(split_terms(values).bounds))

    lengths = texts.select(
        apply_sliced(lambda: compute_lengths, col("text"), "bigint").alias("n")
    )
    return tuple(lengths.agg(count_if(col("n") > 0), zeroifnull(F.sum("n"))).first())


def build_index(
    docs: DataFrame, params: BM25Params = BM25Params(), shard_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Build index shards covering every term of every text, to be written with ``store_index``.

    Texts are tokenised with ``split_terms``. Null and empty texts are skipped, and long texts are
    not truncated. Duplicate rows are indexed as separate documents. Rows with a null id count in
    the corpus statistics but are never returned. Other columns are ignored, whatever their names.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    corpus_size = _corpus_size(texts)

    def build_shard(rows: pa.RecordBatch) -> Iterator[dict]:
        rows = rows.sort_by("doc_id")
        terms, doc_idx, term_idx, term_freqs = _count_terms(rows["text"])
        if not len(terms):
            return
        lengths = np.bincount(doc_idx, term_freqs).astype(np.int64)
        doc_freqs = np.bincount(term_idx)
        # Adjacent rows share a treap cell's upper bound, so keep rare terms away from common ones.
        term_order = np.argsort(-doc_freqs, kind="stable")
        shard = {
            "n_documents": np.count_nonzero(lengths),
            "terms": " ".join(terms.take(term_order).to_numpy(False)),
            "holders": compress(doc_freqs[term_order]),
        }
        doc_ids = rows["doc_id"].drop_null().to_numpy()
        if (has_doc_id := doc_idx < len(doc_ids)).any():
            impacts = (
                10**9
                * term_freqs
                // (1000 * term_freqs + params.damping(lengths, *corpus_size)[doc_idx])
            )
            points = (
                values[has_doc_id]
                for values in (term_order.argsort()[term_idx], doc_idx, impacts)
            )
            treap = Treap.of_points(*points)
            shard |= {"doc_ids": doc_ids, "side": treap.side, "cells": treap.to_parts()}
        yield shard

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"], shard_bytes):
                yield pa.RecordBatch.from_pylist(
                    list(build_shard(batch[chunk])), _SHARD_SCHEMA
                )

    return texts.mapInArrow(index_partition, from_arrow_schema(_SHARD_SCHEMA))


def store_index(shards: DataFrame, path: str) -> DataFrame:
    """Write ``shards`` as Parquet to a new ``path`` and return the stored index for ``search``."""
    shards.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    return shards.sparkSession.read.schema(shards.schema).parquet(path)


def _iter_shards(batches: Iterator[pa.RecordBatch], terms: pa.Array) -> Iterator[tuple]:
    """Yield each shard with its matrix row index for each of ``terms``, or -1 if absent."""
    for batch in batches:
        for i in range(len(batch)):
            shard_terms = pc.split_pattern(batch["terms"][i : i + 1], " ").flatten()
            term_rows = (
                pc.index_in(terms, shard_terms.cast(terms.type))
                .fill_null(-1)
                .to_numpy()
            )
            yield batch[i : i + 1].drop_columns("terms").to_pylist()[0], term_rows


def _compute_term_weights(
    index: DataFrame, terms: pa.Array, n_documents: int
) -> np.ndarray:
    """Compute each term's IDF weight across all shards, without reading the treap cells."""
    broadcast_terms = index.sparkSession.sparkContext.broadcast(terms)

    def sum_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(broadcast_terms.value), np.int64)
        for shard, term_rows in _iter_shards(batches, broadcast_terms.value):
            doc_freqs += decompress(shard["holders"])[term_rows] * (term_rows >= 0)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = index.select("terms", "holders").mapInArrow(
        sum_doc_freqs, "term bigint, holders bigint"
    )
    weights = np.zeros(len(terms), np.int64)
    for term_idx, doc_freq in partial_counts.groupBy("term").sum("holders").collect():
        weights[term_idx] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    return weights


def _top_k_per_task(
    index: DataFrame, block: DataFrame, n_documents: int, k: int
) -> DataFrame:
    """Return ``item_id``, ``score`` and ``doc_id`` of each item's top ``k`` hits per ``task``."""
    query_text = concat_ws(" ", collect_list("text")).alias("text")
    items = block.groupBy("item_id").agg(query_text).toArrow()
    terms, item_idx, term_idx, term_freqs = _count_terms(items["text"].combine_chunks())
    weights = term_freqs * _compute_term_weights(index, terms, n_documents)[term_idx]
    queries = items["item_id"].combine_chunks(), terms, item_idx, term_idx, weights
    broadcast_queries = index.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, item_idx, term_idx, weights = broadcast_queries.value
        top_k = TopKHits(len(item_ids), k)
        for shard, term_rows in _iter_shards(batches, terms):
            treap = Treap.from_parts(shard["side"], shard["cells"])
            doc_ids = shard["doc_ids"]
            matched = np.flatnonzero((term_rows[term_idx] >= 0) & (weights > 0))
            group_ids = (
                np.searchsorted(item_idx[matched], item_idx[matched])
                * len(doc_ids)
                // _GRID_PER_DESCENT
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(group_ids, prepend=-1)), len(matched)]
            ):
                group = matched[start:end]
                treap.search(
                    item_idx[group],
                    term_rows[term_idx[group]],
                    weights[group],
                    np.array(doc_ids),
                    top_k,
                )
        query_idx, score, doc_id = top_k.hits
        yield pa.record_batch(
            {"item_id": item_ids.take(query_idx), "score": score, "doc_id": doc_id}
        )

    fields = [
        block.schema["item_id"],
        *StructType.fromDDL("score bigint, doc_id bigint"),
    ]
    searchable_shards = index.where("side IS NOT NULL").select(
        "terms", "doc_ids", "side", "cells"
    )
    hits = searchable_shards.mapInArrow(
        search_partition, StructType(fields).toNullable()
    )
    return hits.withColumn("task", spark_partition_id())


def _select_top_k(hits: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    rank_window = Window.partitionBy("item_id", *partition_cols).orderBy(
        desc("score"), "doc_id"
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def search(
    index: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's exact top ``k`` hits.

    Only positive scores are returned, so an item with null or empty ``text`` yields no rows. Ties
    are broken by ascending ``doc_id``. Rows of ``items`` are deduplicated, and different texts with
    the same id, which may be null, form one query. Other columns are ignored, whatever their names.

    Items are broadcast in blocks of ``block_bytes``, and each block takes one pass over the index.
    Each task keeps a running top ``k`` across its shards, and only those hits are shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_documents = index.agg(zeroifnull(F.sum("n_documents"))).first()[0]
    blocks = split_into_blocks(items, block_bytes)
    block_hits = (
        materialize(_top_k_per_task(index, block, n_documents, k)) for block in blocks
    )
    merged = _select_top_k(
        reduce(DataFrame.union, block_hits), k, col("task") % _MERGE_GROUPS
    )
    return _select_top_k(merged, k).select("item_id", "rank", "doc_id", "score")
