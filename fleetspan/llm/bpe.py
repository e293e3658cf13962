"""Byte-level BPE encoding and decoding of documents, in a single pass with no shuffle.

``token_ids`` is a binary column of little-endian unsigned 32-bit integers, which a training data
loader can read with ``numpy.frombuffer(token_ids, "<u4")``. Rows are processed independently, so
duplicate rows and null ids need no special handling. Texts of any length are processed in linear
time without truncation, and each worker's caches are limited to ``CACHE_BYTES``. Output columns
replace existing columns of the same name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from fleetspan.llm.batches import (
    CACHE_BYTES,
    apply_sliced,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)
from fleetspan.llm.transducer import Utf8StreamDecoder
from fleetspan.llm.vocabularies import (
    BYTE_RANKS_FILE,
    parse_ranks,
    read_vocabulary,
    make_transducer_encoder,
)
from fleetspan.llm.words import WordEncoder, pack_token_ids

_TOKENS_PER_FEED = 4096


class Codec:
    """BPE encoder and decoder for a ranks file. Word and transition caches share ``cache_bytes``."""

    def __init__(self, file: bytes, cache_bytes: int = CACHE_BYTES) -> None:
        ranks = parse_ranks(file)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, unknown_token)
                for rank in range(max(tokens_by_rank) + 2)
            ]
        )
        encode_words = make_transducer_encoder(ranks, cache_bytes // 2)
        self._by_word = WordEncoder(encode_words, len(self._tokens), cache_bytes // 2)

    def stream(self, id_chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the incrementally decoded text for each chunk of ids, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        for ids in id_chunks:
            tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
            _, offsets, data = tokens.buffers()
            yield decoder.feed(
                data[: np.frombuffer(offsets, np.int32)[len(ids)]].to_pybytes()
            )
        yield decoder.finish()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as a struct of ``token_ids`` and ``n_tokens``."""
        ids = self._by_word(texts)
        columns = [pack_token_ids(ids), pc.list_value_length(ids)]
        return pa.StructArray.from_arrays(columns, ["token_ids", "n_tokens"])

    def _parts(self, token_ids: bytes) -> Iterator[str]:
        ids = np.frombuffer(token_ids, "<u4", len(token_ids) // 4)
        chunk_starts = range(0, len(ids), _TOKENS_PER_FEED)
        return self.stream(
            ids[start : start + _TOKENS_PER_FEED] for start in chunk_starts
        )

    def _decoded_sha256(self, token_ids: bytes) -> str:
        digest = hashlib.sha256()
        for chunk in self._parts(token_ids):
            digest.update(chunk.encode())
        return digest.hexdigest()

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to text."""
        return pa.array(
            ["".join(self._parts(ids)) for ids in token_ids.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``encode`` fields plus ``decoded_sha256``, the digest of the decoded text."""
        token_ids, n_tokens = self.encode(texts).flatten()
        digests = pa.array(
            map(self._decoded_sha256, token_ids.to_pylist()), pa.string()
        )
        field_names = ["token_ids", "n_tokens", "decoded_sha256"]
        return pa.StructArray.from_arrays([token_ids, n_tokens, digests], field_names)


def _apply_codec(
    docs_df: DataFrame, ranks_file: str, method, values: Column, schema: str
) -> Column:
    get_codec = cache_per_worker(
        docs_df.sparkSession, Codec, read_vocabulary(ranks_file)
    )
    return apply_sliced(
        lambda: lambda batch: method(get_codec(), batch), values, schema
    )


def encode_documents(
    docs_df: DataFrame, ranks_file: str = BYTE_RANKS_FILE
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    Each match of ``SPLIT_PATTERN`` is encoded separately. Special tokens are not recognised.
    """
    schema = "token_ids binary, n_tokens bigint"
    return with_struct_fields(
        docs_df,
        _apply_codec(docs_df, ranks_file, Codec.encode, sanitize_text(), schema),
    )


def decode_documents(
    docs_df: DataFrame, ranks_file: str = BYTE_RANKS_FILE
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null input decodes to an empty string.

    Unknown ids and invalid UTF-8 sequences become U+FFFD. A truncated trailing id is ignored.
    """
    token_ids = coalesce("token_ids", lit(b""))
    return docs_df.withColumn(
        "decoded", _apply_codec(docs_df, ranks_file, Codec.decode, token_ids, "string")
    )


def round_trip(docs_df: DataFrame, ranks_file: str = BYTE_RANKS_FILE) -> DataFrame:
    """Add the ``encode_documents`` columns and ``decoded_sha256``, the decoded text's hex digest.

    The decoded text is hashed incrementally, so it is never fully in memory or returned to Spark.
    """
    schema = "token_ids binary, n_tokens bigint, decoded_sha256 string"
    return with_struct_fields(
        docs_df,
        _apply_codec(docs_df, ranks_file, Codec.round_trip, sanitize_text(), schema),
    )
