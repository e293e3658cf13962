"""Tests for benchmark decontamination. All benchmark items and texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from fleetspan.llm import queries
from fleetspan.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from fleetspan.llm.terms import split_terms
from fleetspan.llm.windows import WindowSet
from fleetspan.runtime import create_local_df
from tests.llm import corpus

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows through the old town of São Tomé and into the gulf"


def reference_occurrences(text, items, width):
    words = corpus.terms(text)
    for item_id, item in items:
        item_terms = corpus.terms(item)
        size = min(len(item_terms), width)
        ngrams = {
            tuple(item_terms[pos : pos + size])
            for pos in range(len(item_terms) - size + 1)
        }
        for pos in range(len(words) - size + 1 if size else 0):
            if tuple(words[pos : pos + size]) in ngrams:
                yield item_id, pos, size


def random_texts(seed, count, max_fragments):
    rng = random.Random(seed)
    fragments = ["a ", "A, ", "b\n", "b-", "é ", "É ", "c_", "1"]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def test_terms_and_offsets_match_regex():
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS] + random_texts(1, 200, 9)
    terms = split_terms(pa.array(["skipped", *texts])[1:])
    for i, text in enumerate(texts):
        doc_slice = slice(*terms.bounds[i : i + 2])
        offsets = zip(terms.starts[doc_slice], terms.ends[doc_slice])
        substrings = (
            text.encode()[start:end].lower().decode() for start, end in offsets
        )
        assert (
            terms.values[doc_slice].to_pylist()
            == list(substrings)
            == corpus.terms(text)
        )


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_hash_collisions_do_not_affect_matches(hash_bits):
    items = random_texts(2, 30, 12)
    texts = random_texts(3, 100, 30)
    terms = split_terms(pa.array(texts))
    matches = WindowSet.of_items(pa.array(items), 5, hash_bits).find(terms)
    assert set(zip(matches.start, matches.size)) == {
        (doc_offset + pos, size)
        for doc_offset, text in zip(terms.bounds, texts)
        for _, pos, size in reference_occurrences(text, enumerate(items), 5)
    }


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_edge_case_rows_match_brute_force_across_block_sizes(spark, block_bytes):
    items = [(i // 2, f"c c {text}") for i, text in enumerate(random_texts(4, 24, 12))]
    items += [
        (50, None),
        (51, "?!"),
        (52, "X"),
        (52, "X"),
        (None, "two spaces"),
        (53, QUESTION),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *random_texts(5, 80, 200),
        f"{corpus.PROSE} {QUESTION}. " * 300,
    ]
    rows = [*enumerate(texts), (None, "x"), (3, "x")]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows)
    )
    actual = find_contamination(
        docs_df, create_local_df(spark, items, ITEM_SCHEMA), 6, block_bytes
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        words = corpus.terms(text := dict(rows)[row.doc_id])
        expected = list(reference_occurrences(text, items, 6))
        hit_positions = sorted(
            {pos + offset for _, pos, size in expected for offset in range(size)}
        )
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words),
            len(hit_positions),
            bool(hit_positions),
        )
        assert Counter(row.item_ids) == Counter({item_id for item_id, _, _ in expected})
        assert [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ] == hit_positions
        for span in row.spans:
            assert corpus.terms(text[span.start : span.end]) == words[span[0] : span[1]]


def test_removes_spans_or_documents_without_shuffle(spark):
    words = QUESTION.split()
    nested_text = f"{' '.join(words[:7])} ({QUESTION}) {' '.join(words[7:])}"
    rows = [
        (1, f"Café? {QUESTION.title()}? None!"),
        (2, f"{QUESTION}."),
        (3, nested_text),
    ]
    clean_rows = [(4, " ".join(words[:9])), (5, None), (None, ""), (None, "")]
    docs_df = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(spark, rows + clean_rows)
    )
    benchmark_df = create_local_df(spark, [(0, QUESTION)], ITEM_SCHEMA)

    filtered_df = drop_contaminated(docs_df, benchmark_df)
    trimmed_df = remove_contaminated_spans(docs_df, benchmark_df)
    assert filtered_df.columns == trimmed_df.columns == docs_df.columns
    assert (
        "Exchange" not in corpus.get_physical_plan(trimmed_df)
        and corpus.get_physical_plan(filtered_df).count("ArrowEval") == 1
    )
    assert [row[:2] for row in filtered_df.collect()] == clean_rows
    segments = [
        (1, "Café? "),
        (1, "? None!"),
        *((3, part) for part in nested_text.split(QUESTION)),
    ]
    assert [row[:2] for row in trimmed_df.collect()] == segments + clean_rows
    assert find_contamination(trimmed_df, benchmark_df).filter("contaminated").isEmpty()


def test_handles_empty_tables(spark):
    docs_df = corpus.make_documents(spark, ["a b"])
    benchmark_df = create_local_df(spark, [(0, "a")], ITEM_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (0, 2, 0, [], [], False)
    ]


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    corpus.assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, data_dir)
    assert not overlap_df.filter("contaminated").isEmpty()
