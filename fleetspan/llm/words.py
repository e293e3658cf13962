"""Split Arrow text arrays into words so that expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetspan.llm.batches import CACHE_BYTES, get_offsets_and_bytes, lengths_to_offsets
from fleetspan.llm.word_cache import WordCache, build_cache_keys

EncodeWords = Callable[[list[str]], pa.LargeListArray]

# Contains a split point, so it cannot occur in any word that ``WordEncoder`` passes to the tokenizer.
WORD_SEPARATOR = "<|end of word|>"


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly and return the words, with leading whitespace, and per-text offsets.

    Splits occur where ASCII whitespace follows a character that is not Unicode whitespace.
    """
    offsets, data = get_offsets_and_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == 0x20) | (data[1:] - 0x09 <= 4)) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    is_split[2:-1] &= data[:-2] != 0xC2
    is_split[3:-1] &= data[:-3] - 0xE1 > 2
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.searchsorted(splits, offsets)


def build_id_lists(
    offsets: np.ndarray, ids: np.ndarray | pa.Array
) -> pa.LargeListArray:
    """Build a list array from flattened token ``ids`` and their list ``offsets``."""
    return pa.LargeListArray.from_arrays(
        pa.array(offsets, pa.int64()), pa.array(ids, pa.uint32())
    )


def split_on_separator(ids: np.ndarray, separator: int) -> pa.LargeListArray:
    """Split ``ids`` into lists terminated by ``separator``, dropping the separators."""
    ends = np.flatnonzero(ids == separator)
    return build_id_lists(
        np.append(0, ends - np.arange(len(ends))), ids[ids != separator]
    )


def pack_token_ids(id_lists: pa.LargeListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    ids = id_lists.values.to_numpy().astype("<u4", copy=False)
    buffers = [None, pa.py_buffer(4 * id_lists.offsets.to_numpy()), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
        pa.binary()
    )


def interleave_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays in order, using ``true_values`` where ``mask`` is set and ``false_values`` elsewhere."""
    indices = np.where(mask, mask.cumsum(), len(true_values) + (~mask).cumsum()) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class WordEncoder:
    """Tokenizes texts word by word, caching the ids of frequent words within ``cache_bytes``.

    The result matches whole-text encoding for any tokenizer that splits wherever whitespace begins.
    ``encode_words`` receives distinct words and returns the token ids of each. Long words, such as
    paragraphs in a script without spaces, are encoded but not cached.
    """

    def __init__(
        self,
        encode_words: EncodeWords,
        vocabulary_size: int,
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._cache = WordCache(cache_bytes, vocabulary_size)

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        words, text_offsets = _split_before_whitespace(texts)
        encoded = words.dictionary_encode()
        keys = build_cache_keys(encoded.dictionary)
        counts = np.bincount(encoded.indices.to_numpy())
        is_hit, lengths, cached_ids = self._cache.look_up(keys, counts)
        new_ids = self._encode_words(
            encoded.dictionary.filter(~is_hit).to_numpy(False).tolist()
        )
        self._cache.offer(keys[~is_hit], counts[~is_hit], new_ids)
        lookup = interleave_by_mask(
            is_hit, build_id_lists(lengths_to_offsets(lengths), cached_ids), new_ids
        )
        ids_by_word = lookup.take(encoded.indices)
        return build_id_lists(
            ids_by_word.offsets.to_numpy()[text_offsets], ids_by_word.values
        )
