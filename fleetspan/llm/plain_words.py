"""Fast path for encoding plain words with a word-level ``tokenizers`` tokenizer.

A *plain* word is leading whitespace, letters and optional trailing punctuation. For these words,
the library spends more time on normalization and pre-tokenization than on BPE merges. A tokenizer
that strips whitespace and lowercases sees the same *piece* (pre-token) in ``word``, ``Word`` and
``word,``, so its model only needs to encode that piece once.
"""

from __future__ import annotations

import string
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from fleetspan.llm.words import (
    EncodeWords,
    WordEncoder,
    build_id_lists,
    interleave_by_mask,
)

# Latin-1 and basic Cyrillic letters, none of which combine with adjacent characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x100), *range(0x410, 0x450)]))
)
_PUNCTUATION = '.,;:!?#$%&*")-'
_PLAIN_WORD_PATTERN = (
    f"^[{string.whitespace}]*(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"
)

_PIECES_PER_CALL = 200


def _plain_word_mask(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)


def _pretokenize(plain_words: pa.Array) -> pa.Array:
    """Lowercase each plain word and prefix each of its pieces with a space."""
    words = pc.utf8_lower(pc.ascii_ltrim_whitespace(plain_words))
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    return pc.ascii_rtrim_whitespace(
        pc.binary_join_element_wise("", letters, punctuation, " ")
    )


def _matches_tokenizer(
    tokenizer: Tokenizer, piece_tokenizer: Tokenizer, is_piece_end: np.ndarray
) -> bool:
    """Check that the fast path matches ``tokenizer`` on all plain characters and plain added tokens."""
    probes = pa.array(
        [f" {letter}a{letter}" for letter in _LETTERS]
        + [
            f"{space}Ab{mark}.{mark}"
            for space in string.whitespace
            for mark in _PUNCTUATION
        ]
        + [
            f" a{token.content}"
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
    )
    plain_probes = probes.filter(_plain_word_mask(probes))
    pieces = "".join(_pretokenize(plain_probes).to_pylist())
    expected_ids = tokenizer.encode(
        "".join(plain_probes.to_pylist()), add_special_tokens=False
    ).ids
    return expected_ids == piece_tokenizer.encode(pieces).ids and is_piece_end[
        expected_ids
    ].sum() == pieces.count(" ")


def build_plain_word_encoder(
    tokenizer: Tokenizer, fallback_encoder: EncodeWords, cache_bytes: int
) -> EncodeWords | None:
    """Build an encoder that tokenizes plain words by piece and others with ``fallback_encoder``.

    The token ids of frequent pieces are cached, up to ``cache_bytes``. Returns None if ``tokenizer``
    has no end-of-word suffix or encodes plain words differently from the fast path.
    """
    if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
        return None
    vocabulary = tokenizer.get_vocab()
    is_piece_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_piece_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    piece_tokenizer = Tokenizer(tokenizer.model)
    piece_tokenizer.pre_tokenizer = Sequence(
        [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    if not _matches_tokenizer(tokenizer, piece_tokenizer, is_piece_end):
        return None

    def encode_pieces(pieces: list[str]) -> pa.LargeListArray:
        batch_starts = range(0, len(pieces), _PIECES_PER_CALL)
        texts = (
            "".join(pieces[start : start + _PIECES_PER_CALL]) for start in batch_starts
        )
        id_batches = (
            piece_tokenizer.encode_batch_fast([text])[0].ids for text in texts
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        return build_id_lists(np.append(0, np.flatnonzero(is_piece_end[ids]) + 1), ids)

    piece_encoder = WordEncoder(encode_pieces, len(is_piece_end), cache_bytes)

    def encode_words(words: list[str]) -> pa.LargeListArray:
        word_array = pa.array(words, pa.string())
        is_plain = _plain_word_mask(word_array)
        fallback_ids = fallback_encoder(list(compress(words, ~is_plain)))
        if not is_plain.any():
            return fallback_ids
        return interleave_by_mask(
            is_plain,
            piece_encoder(_pretokenize(word_array.filter(is_plain))),
            fallback_ids,
        )

    return encode_words
