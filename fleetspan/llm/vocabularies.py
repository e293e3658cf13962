"""Loaders for public vocabulary files, and encoders backed by their tokenizer libraries.

Files are read on the driver and broadcast, so executors do not need a local copy.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from fleetspan.llm.batches import (
    CACHE_BYTES,
    ArrayFunction,
    apply_sliced,
    cache_per_worker,
    sanitize_text,
)
from fleetspan.llm.plain_words import build_plain_word_encoder
from fleetspan.llm.transducer import Transducer
from fleetspan.llm.words import (
    WORD_SEPARATOR,
    EncodeWords,
    WordEncoder,
    build_id_lists,
    interleave_by_mask,
    split_on_separator,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Pre-tokenization regex that byte-level vocabularies use to split text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_CALL = 200
# tiktoken's regex engine fails on runs of about a million whitespace characters.
_MAX_TIKTOKEN_CHARS = 100_000


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Parse ``base64 rank`` lines into a mapping from token to rank (its id and merge priority)."""
    lines = filter(None, map(bytes.split, file.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_transducer_encoder(ranks: dict[bytes, int], cache_bytes: int) -> EncodeWords:
    """Build a linear-time encoder that runs each piece of each word through a ``Transducer``."""
    encode = Transducer(ranks, cache_bytes).encode
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_words(words: list[str]) -> pa.LargeListArray:
        ids, byte_offsets = bytearray(), [0]
        for word in words:
            is_single_piece = word[0] == " " and word[1:].isalpha()
            for piece in [word] if is_single_piece else pretokenize(word):
                encode(piece.encode(), ids)
            byte_offsets.append(len(ids))
        return build_id_lists(np.array(byte_offsets) // 4, np.frombuffer(ids, "<u4"))

    return encode_words


def make_tiktoken_encoder(
    file: bytes, cache_bytes: int = CACHE_BYTES // 2
) -> WordEncoder:
    """Build a tiktoken encoder from a ranks file, without special tokens.

    Words too long for tiktoken, such as huge runs of whitespace, fall back to a transducer that
    produces the same ids.
    """
    ranks = parse_ranks(file)
    separator_id = max(ranks.values()) + 1
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={WORD_SEPARATOR: separator_id},
    )
    get_fallback_encoder = cache(
        lambda: make_transducer_encoder(ranks, cache_bytes // 8)
    )

    def encode_with_tiktoken(words: list[str]) -> pa.LargeListArray:
        ids = encoding.encode_to_numpy(
            WORD_SEPARATOR.join([*words, ""]), allowed_special="all"
        )
        return split_on_separator(ids, separator_id)

    def encode_words(words: list[str]) -> pa.LargeListArray:
        is_short = (
            np.fromiter(map(len, words), np.int64, len(words)) <= _MAX_TIKTOKEN_CHARS
        )
        if is_short.all():
            return encode_with_tiktoken(words)
        short_words = list(compress(words, is_short))
        long_words = list(compress(words, ~is_short))
        return interleave_by_mask(
            is_short,
            encode_with_tiktoken(short_words),
            get_fallback_encoder()(long_words),
        )

    return WordEncoder(encode_words, separator_id, cache_bytes - cache_bytes // 8)


def tokenizer_encoder(file: bytes, cache_bytes: int = CACHE_BYTES) -> WordEncoder:
    """Build an encoder from a Hugging Face ``tokenizers`` JSON file. It adds no special tokens."""
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([WORD_SEPARATOR])
    separator_id = tokenizer.token_to_id(WORD_SEPARATOR)

    def encode_words(words: list[str]) -> pa.LargeListArray:
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            joined = WORD_SEPARATOR.join([*words[start : start + _WORDS_PER_CALL], ""])
            ids += tokenizer.encode(joined, add_special_tokens=False).ids
        return split_on_separator(np.array(ids, np.uint32), separator_id)

    if fast_encoder := build_plain_word_encoder(
        tokenizer, encode_words, cache_bytes // 2
    ):
        return WordEncoder(fast_encoder, separator_id, cache_bytes // 2)
    return WordEncoder(encode_words, separator_id, cache_bytes)


def _make_token_counter(file: bytes) -> ArrayFunction:
    encode = make_tiktoken_encoder(file)
    return lambda texts: pc.list_value_length(encode(texts))


def count_tokens(spark: SparkSession, ranks_path: str = BYTE_RANKS_FILE) -> Column:
    """Return the byte-level token count of the full ``text`` column, or 0 where it is null."""
    counter = cache_per_worker(spark, _make_token_counter, read_vocabulary(ranks_path))
    return apply_sliced(counter, sanitize_text(), "bigint")
