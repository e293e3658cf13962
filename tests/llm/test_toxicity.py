"""Tests for text normalization, term matching and toxicity scoring. All insults are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, when

from fleetspan.llm import queries
from fleetspan.llm.lexicon import TextNormalizer, TermMatcher
from fleetspan.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from fleetspan.runtime import create_local_df
from tests.llm import corpus


def test_obfuscated_variants_normalize_to_canonical_form():
    normalize = TextNormalizer()
    obfuscations = {
        "idiot": [
            "IDIOT!!",
            "1d10t",
            "id!ot",
            "\u0456d\u0456\u043et",
            "ｉｄｉｏｔ",
            "id\u200biot",
            "@idiot",
        ],
        "loser": [
            "l0s3r",
            "1oser",
            "lo$er",
            "|loser|",
            "l\u0336o\u0336ser",
            "loser$$$",
        ],
        "stupid": ["$tupid", "57upid", "\U0001d42ctupid"],
    }
    for word, variants in obfuscations.items():
        assert {normalize(variant) for variant in variants} == {normalize(word)}
    assert normalize("455, año  ano") == " 455 año ano "
    assert normalize("") == " "


def test_term_matcher_matches_reference():
    terms = ["a", "b c", "a b", "d"]
    exceptions = ["a b c", "c d", "d a d"]
    matcher = TermMatcher(terms, exceptions)
    rng = random.Random(3)

    def find_spans(words, phrase):
        size = len(phrase.split())
        return [
            (i, i + size)
            for i in range(len(words))
            if words[i : i + size] == phrase.split()
        ]

    for _ in range(500):
        words = rng.choices(["a", "b", "c", "d", "ab"], k=rng.randrange(25))
        exception_spans = [
            span for phrase in exceptions for span in find_spans(words, phrase)
        ]
        expected = [
            index
            for index, term in enumerate(terms)
            for start, end in find_spans(words, term)
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in exception_spans
            )
        ]
        assert sorted(matcher(", ".join(words))) == expected
    assert TermMatcher([])("a") == []


def test_scores_reflect_term_weights_text_length_and_exceptions(spark):
    insult = "you stup1d m0ron"
    texts = [
        insult,
        f"{insult} {corpus.PROSE * 3000}",
        "pond scum in the trash can",
        *corpus.EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, insult), (0, insult)]
    scored_df = score_toxicity(
        corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    )
    assert "Exchange" not in corpus.get_physical_plan(scored_df)
    short_row, long_row, *benign_rows, null_id_row, duplicate_row = scored_df.select(
        "score", "n_terms"
    ).collect()
    assert short_row == null_id_row == duplicate_row and short_row.score > 0.9
    assert long_row.n_terms == 2 and benign_rows[0].score < long_row.score < 0.05
    assert set(benign_rows) == {(benign_rows[0].score, 0)}


def test_scores_match_reference(spark):
    lexicon = Lexicon({"bad": 2.5, "very bad": 1.0, "go away": 4.0}, ["bad luck"], -3)
    rng = random.Random(1)
    words = [
        "bad",
        "very",
        "go",
        "away",
        "luck",
        "fine",
        "bad.",
        "go!",
        "very?",
        "badly",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(200)]
    for row in score_toxicity(corpus.make_documents(spark, texts), lexicon).collect():
        patterns = {r"bad\b(?! luck)": 2.5, r"very bad\b": 1.0, "go away": 4.0}
        weights = [
            w for pattern, w in patterns.items() for _ in re.findall(pattern, row.text)
        ]
        log_odds = -3 + sum(weights) * 100 / (100 + len(row.text.split()))
        assert row.n_terms == len(weights)
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_phrases_do_not_match_across_sentence_boundaries(spark):
    is_toxic = {
        "Off you go. Die casting starts at noon.": False,
        "Ready, go!\nDie Zeit läuft.": False,
        "Where to go\n\nDie casting": False,
        "You idiot. Proof is here.": True,
        "It is idiot proof.": False,
        "go\ndie": True,
        "go.die": True,
    }
    results = score_toxicity(corpus.make_documents(spark, is_toxic)).collect()
    assert {
        row.text: row.score >= queries.TOXICITY_THRESHOLD for row in results
    } == is_toxic


def test_scripts_without_spaces_are_matched_inside_sentences(spark):
    lexicon = Lexicon({"白痴": 5.0, "idiot": 5.0, "โง่": 5.0}, ["白痴天才"])
    expected_counts = {
        "你这个白痴！": 1,
        "你是idiot吗": 1,
        "คุณโง่มาก": 1,
        "雪很白。痴心不改": 0,
        "他是白痴天才": 0,
    }
    texts = [*expected_counts, "白痴" + "今天天气很好" * 500]
    *short_rows, long_row = score_toxicity(
        corpus.make_documents(spark, texts), lexicon
    ).collect()
    assert {row.text: row.n_terms for row in short_rows} == expected_counts
    assert long_row.n_terms == 1 and long_row.score < 0.05 < short_rows[0].score


def test_fit_lexicon_retains_all_predictive_terms(spark):
    insults = [*corpus.words(99, 700), "你这笨瓜"]
    texts = [f"{insult} {insult}" for insult in insults for _ in range(3)]
    docs = corpus.make_documents(
        spark, [*texts, *(f"你这人 笨重 西瓜 fine {i}" for i in range(6000))]
    )
    is_toxic = col("doc_id") < len(texts)
    lexicon = fit_lexicon(docs, docs.select("doc_id", is_toxic.alias("toxic")))
    assert (
        score_toxicity(docs, lexicon)
        .filter((col("score") >= 0.3) != is_toxic)
        .isEmpty()
    )


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    scores = queries.toxicity_scores(spark, data_dir).collect()
    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = queries.read_corpus_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_corpus_table(spark, data_dir).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores
    )


def test_fit_lexicon_learns_new_terms_but_not_co_occurring_words(spark):
    def make_text(i):
        insults = ["grobnak"] * 3 + ["bystander"] * (i < 10) if i % 5 == 0 else []
        return " ".join([*corpus.words(i % 7, 40), *insults])

    docs = corpus.with_conflicting_columns(
        corpus.make_documents_with_ids(
            spark, [*((i, make_text(i)) for i in (0, *range(100))), (None, None)]
        )
    )
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(100)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    lexicon = fit_lexicon(docs, labels_df)
    assert lexicon.terms["grobnak"] > 3 and lexicon.terms.get("bystander", 0) < 0.5
    assert lexicon.terms["idiot"] == 5
    assert (
        fit_lexicon(docs, labels_df.filter("toxic = 0"))
        == fit_lexicon(docs.limit(0), labels_df)
        == Lexicon()
    )
    assert score_toxicity(docs.limit(0), lexicon).collect() == []


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
