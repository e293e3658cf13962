"""Tests for the PFOR block codec, the shard file format and corpus write/read round trips."""

import io
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetspan.llm import queries
from fleetspan.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from fleetspan.llm.token_files import read_manifest, read_token_files, write_token_files
from fleetspan.llm.token_shard import ShardReader, write_shard
from fleetspan.llm.vocabularies import WORD_TOKENIZER_FILE, read_vocabulary
from tests.llm import corpus


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER_FILE))

    def encode_to_bytes(text):
        return np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        ).tobytes()

    return encode_to_bytes


@settings(max_examples=200)
@given(
    st.integers(0, 32),
    st.integers(0, 700),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 99),
)
def test_block_codec_round_trip(bits, count, percentile, seed):
    rng = np.random.default_rng(seed)
    upper_bounds = np.where(rng.random(count) < 0.05, 2**32, 2**bits)
    values = rng.integers(0, upper_bounds).astype(np.uint32)
    assert (
        decode_blocks(*encode_blocks(values, percentile))[:count].tolist()
        == values.tolist()
    )


def test_encoded_block_matches_known_bytes():
    values = np.array([1000, 1001, 1002, 1003] * 32, np.uint32)
    values[5] = 1000 + 0x1234 * 4 + 1
    data, offsets = encode_blocks(values, 90)
    header = "e8030000 02 01 02"
    packed = "e4" * 32
    patch = "05 3412"
    assert (data.tobytes(), offsets.tolist()) == (
        bytes.fromhex(header + packed + patch),
        [0],
    )


def test_shard_index_supports_range_reads():
    tokens = np.random.default_rng(1).zipf(1.4, 1000).astype(np.uint32)
    buffer = io.BytesIO()
    batches = [
        (pa.array([None, 5]), [1, 299], tokens[:300]),
        (pa.array([6]), [700], tokens[300:]),
    ]
    assert write_shard(buffer, batches, 90) == (3, 1000)
    shard = ShardReader(buffer)
    assert (shard.doc_ids.to_pylist(), shard.bounds.tolist()) == (
        [None, 5, 6],
        [0, 1, 300, 1000],
    )
    for start, end in (
        (0, 1000),
        (BLOCK_SIZE, 2 * BLOCK_SIZE),
        (127, 129),
        (999, 1000),
        (256, 256),
    ):
        assert shard.tokens(start, end).tolist() == tokens[start:end].tolist()
    with pytest.raises(ValueError, match="complete"):
        ShardReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_edge_case_documents_are_stored_in_id_order(spark, tmp_path, expected_ids):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (-3, corpus.PROSE * 1000),
        (3, "x"),
        (None, "no id"),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    output_dir = tmp_path / "the tokens"
    write_token_files(docs, str(output_dir), end_id=1, tokens_per_file=10)
    (output_dir / "tokens-000000-0000-of-a-lost-task.pfor").write_bytes(b"cut off")

    results = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.token_ids)) for row in results) == Counter(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )
    assert [row.doc_id for row in results] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row.start for row in results] == [
        0,
        *np.cumsum([row.n_tokens for row in results[:-1]]),
    ]
    assert read_manifest(spark, str(output_dir)).count() > 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), end_id=1)


def test_empty_table(spark, tmp_path):
    write_token_files(
        corpus.make_documents(spark, []), str(tmp_path / "none"), end_id=1
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_query_matches_reference_tokenizer(spark, data_root, expected_ids):
    data_dir, offset = str(data_root / "sf0.001"), 0
    results = corpus.collect_by_id(queries.stored_tokens(spark, data_dir))
    for row in queries.read_corpus_table(spark, data_dir).orderBy("doc_id").collect():
        token_bytes = expected_ids(row.text)
        assert results.pop(row.doc_id)[1:] == (
            offset,
            len(token_bytes) // 4,
            zlib.crc32(token_bytes),
        )
        offset += len(token_bytes) // 4
    assert not results
