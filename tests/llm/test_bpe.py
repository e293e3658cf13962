"""Tests for the BPE transducer and the streaming UTF-8 decoder."""

import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspan.llm import queries
from fleetspan.llm.bpe import Codec, decode_documents, encode_documents
from fleetspan.llm.transducer import Transducer, Utf8StreamDecoder, iter_merge_steps
from fleetspan.llm.vocabularies import (
    BYTE_RANKS_FILE,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
)
from fleetspan.runtime import create_local_df
from tests.llm import corpus


def make_reference_encoder(name=BYTE_RANKS_FILE):
    ranks = parse_ranks(read_vocabulary(name))
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("seed", range(5))
def test_transducer_matches_bpe_merges_on_all_short_inputs(seed):
    rng, tokens = random.Random(seed), [b"a", b"b"]
    while len(tokens) < 14:
        tokens = list(
            dict.fromkeys([*tokens, rng.choice(tokens) + rng.choice(tokens[:5])])
        )
    merged = tokens[2:] if seed % 2 else rng.sample(tokens[2:], 12)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *merged])
    }
    transducer = Transducer(ranks, cache_bytes=20_000)
    for piece in (
        bytes(piece) for size in range(11) for piece in product(b"ab", repeat=size)
    ):
        transducer.encode(piece, ids := bytearray())
        expected = (
            [piece] if piece in ranks else [*iter_merge_steps(piece, ranks)][-1][1]
        )
        assert np.frombuffer(ids, "<u4").tolist() == [
            ranks[token] for token in expected
        ]


def test_lookahead_does_not_grow_with_input_length():
    transducer = Transducer(
        parse_ranks(read_vocabulary(BYTE_RANKS_FILE)), cache_bytes=1 << 24
    )
    for pattern in (b"a", b"ha", b" ", b".", corpus.PROSE.replace(" ", "").encode()):
        transducer.encode(pattern * 5000, bytearray())
    assert transducer.lookahead < 100


def test_transition_cache_stays_bounded_within_large_piece():
    piece = "".join(corpus.words(1, 3000))
    transducer = Transducer(
        parse_ranks(read_vocabulary(BYTE_RANKS_FILE)), cache_bytes=200_000
    )
    transducer.encode(piece.encode(), ids := bytearray())
    assert ids == make_reference_encoder()(piece)
    assert transducer.n_transitions < 1100


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_encoding_matches_tiktoken_on_random_texts(name):
    rng = random.Random(name)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000  'sé1²日©€\U0001f600",
        "'ll",
        "the",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    codec = Codec(read_vocabulary(name))
    reference_encode = make_reference_encoder(name)
    for batch in (slice(0, 1500), slice(1500, None)):
        token_ids, _, digests = codec.round_trip(pa.array(texts)[batch]).flatten()
        assert token_ids.to_pylist() == list(map(reference_encode, texts[batch]))
        assert codec.decode(token_ids).to_pylist() == texts[batch]
        assert digests.to_pylist() == [
            hashlib.sha256(t.encode()).hexdigest() for t in texts[batch]
        ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(list("aé日\U0001f600".encode() + b"\xc0\xed\xff")))
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([b])) for b in "a日\U0001f600".encode()] == [
        "a",
        "",
        "",
        "日",
        "",
        "",
        "",
        "\U0001f600",
    ]


def test_edge_case_documents_round_trip(spark):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (None, corpus.PROSE * 20_000), (3, "x")]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows)
    )
    reference_encode = make_reference_encoder()
    actual = decode_documents(encode_documents(docs_df)).collect()
    assert [(row.doc_id, row.decoded) for row in actual] == [
        (i, text or "") for i, text in rows
    ]
    assert all(row.token_ids == reference_encode(row.text) for row in actual)
    assert all(4 * row.n_tokens == len(row.token_ids) for row in actual)
    assert encode_documents(docs_df.limit(0)).collect() == []


def test_corrupt_token_ids_decode_to_replacement_characters(spark):
    # Deliberately corrupted: null, an out-of-vocabulary ID, and a truncated ID.
    rows = [
        (None,),
        (b"\xff\xff\xff\xff",),
        (make_reference_encoder()("hi") + b"\x01",),
    ]
    decoded_df = decode_documents(
        create_local_df(spark, rows, "token_ids binary").coalesce(1)
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "\ufffd", "hi"]


def test_query_matches_tiktoken_and_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    reference_encode = make_reference_encoder()
    digests_df = queries.token_digests(spark, data_dir)
    corpus.assert_matches_sql(digests_df, queries.DECODED_DIGESTS_SQL, data_dir)
    for row in digests_df.join(
        queries.read_corpus_table(spark, data_dir), "doc_id"
    ).collect():
        assert row.ids_sha256 == hashlib.sha256(reference_encode(row.text)).hexdigest()
