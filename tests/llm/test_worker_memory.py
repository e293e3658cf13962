"""Worker memory usage across batches of text. All texts here are synthetic."""

import gc
import random
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from fleetspan.llm.batches import BATCH_BYTES_SETTING, SLICE_BYTES, apply_sliced
from fleetspan.llm.bpe import Codec, encode_documents
from fleetspan.llm.mixing import Mixture, plan_mix
from fleetspan.llm.probminhash import shingles_of
from fleetspan.llm.quality import evaluate_quality
from fleetspan.llm.vocabularies import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    make_tiktoken_encoder,
    read_vocabulary,
    tokenizer_encoder,
)
from fleetspan.llm.words import WordEncoder
from fleetspan.runtime import create_local_df
from tests.llm import corpus
from tests.llm.test_bpe import make_reference_encoder

BUDGET_BYTES = 1 << 17
ENCODERS = {
    "library": lambda: make_tiktoken_encoder(
        read_vocabulary(BYTE_RANKS_FILE), BUDGET_BYTES
    ),
    "tokenizer": lambda: tokenizer_encoder(
        read_vocabulary(WORD_TOKENIZER_FILE), BUDGET_BYTES
    ),
    "transducer": lambda: Codec(read_vocabulary(BYTE_RANKS_FILE), BUDGET_BYTES).encode,
}


def encode_as_byte_ids(words):
    return pa.array([list(word.encode()) for word in words], pa.large_list(pa.uint32()))


@pytest.mark.parametrize("name", ENCODERS)
def test_memory_is_bounded_on_text_without_spaces(name):
    rng = random.Random(1)
    characters = [chr(0x4E00 + i) for i in range(60)]
    encode, allocated_bytes = ENCODERS[name](), []
    tracemalloc.start()
    try:
        for _ in range(8):
            encode(
                pa.array(["".join(rng.choices(characters, k=1000)) for _ in range(10)])
            )
            gc.collect()
            allocated_bytes.append(
                tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
            )
    finally:
        tracemalloc.stop()
    assert max(allocated_bytes) - allocated_bytes[0] < BUDGET_BYTES


def test_shingling_has_low_peak_memory_overhead():
    rng = random.Random(1)
    words = [f"word{i}" for i in range(500)]
    texts = pa.array([" ".join(rng.choices(words, k=250)) for _ in range(2000)])
    tracemalloc.start()
    try:
        shingles = shingles_of(texts, 5)
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes - current_bytes < texts.nbytes

    unbatched_shingles = [
        shingles_of(texts[i : i + 1], 5)[0] for i in range(len(texts))
    ]
    np.testing.assert_equal(shingles, unbatched_shingles)


def test_full_cache_retains_frequent_words_and_adapts_to_language_change():
    cache_misses = []
    encode = WordEncoder(
        lambda words: cache_misses.extend(words) or encode_as_byte_ids(words),
        256,
        40_000,
    )
    for language in (1, 2, 3):
        frequent_words = [f" {word}" for word in corpus.words(language, 100)]
        for i in range(60):
            cache_misses.clear()
            text = " ".join(
                ["".join(frequent_words * 3), *corpus.words(100 * language + i, 900)]
            )
            assert encode(pa.array([text])).to_pylist() == [list(text.encode())]
        assert len(set(frequent_words) & set(cache_misses)) <= 3


def test_words_differing_only_in_length_or_suffix_do_not_collide():
    def encode_as_hash_ids(words):
        return pa.array(
            [[hash(word) % 60_000] for word in words], pa.large_list(pa.uint32())
        )

    encode = WordEncoder(encode_as_hash_ids, 60_000)
    words = [
        char * length + suffix
        for char in "\0x"
        for length in range(1, 30)
        for suffix in ("", "y")
    ]
    for _ in range(3):
        assert encode(pa.array(words)).to_pylist() == [
            [hash(word) % 60_000] for word in words
        ]


def test_deleted_codec_is_freed_without_cyclic_gc():
    gc.collect()
    codec = Codec(read_vocabulary(BYTE_RANKS_FILE))
    codec.round_trip(pa.array([corpus.PROSE]))
    codec_ref = weakref.ref(codec)
    del codec
    assert codec_ref() is None
    assert gc.collect() < 100


def test_long_word_token_ids_match_reference_encoder():
    texts = ["a b" + " " * 150_000 + "c d", "\n" * 100_001 + "\t it's", "short"]
    actual = make_tiktoken_encoder(read_vocabulary(BYTE_RANKS_FILE))(
        pa.array(texts)
    ).to_pylist()
    assert [np.array(ids, "<u4").tobytes() for ids in actual] == list(
        map(make_reference_encoder(), texts)
    )


def test_token_counts_are_consistent_for_very_long_whitespace_runs(spark):
    rows = [
        (i, f"x{whitespace * 2_000_000}y", "en", "web")
        for i, whitespace in enumerate(" \n ")
    ]
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    encoded_counts, quality_counts, mix_counts = (
        sorted(result.select("doc_id", "n_tokens").collect())
        for result in (
            encode_documents(docs),
            evaluate_quality(docs),
            plan_mix(docs, Mixture()),
        )
    )
    assert encoded_counts == quality_counts == mix_counts
    assert len(encoded_counts) == 3 and all(
        row.n_tokens > 10_000 for row in encoded_counts
    )


@pytest.mark.parametrize("chosen", [None, 3 * SLICE_BYTES])
def test_arrow_batch_size_defaults_to_slice_size_unless_configured(
    spark, set_conf, chosen
):
    set_conf(BATCH_BYTES_SETTING, chosen or 1)
    if not chosen:
        spark.conf.unset(BATCH_BYTES_SETTING)
    texts = spark.range(0, 100, 1, 1).select(repeat(lit("x"), 100_000).alias("text"))
    lengths = apply_sliced(lambda: pc.binary_length, col("text"), "int")
    assert texts.select(lengths).collect() == [(100_000,)] * 100

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    max_batch_bytes = (
        texts.mapInArrow(get_batch_sizes, "size bigint").agg(F.max("size")).first()[0]
    )
    assert max_batch_bytes == pytest.approx(chosen or SLICE_BYTES, rel=0.1)
