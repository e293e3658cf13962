"""Tests for word count metrics, tokenizer fertility and quality filtering."""

import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from fleetspan.llm import queries, vocabularies
from fleetspan.llm.quality import (
    QualityThresholds,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from fleetspan.runtime import create_local_df
from tests.llm import corpus

RUSSIAN = (
    "Утром в гавани было тихо, и люди, которые ждали всю ночь, спустились к воде встречать первые "
    "лодки. Никто не говорил о шторме. Они считали ящики, чинили порванный парус и несли улов на "
    "рынок, где пекарь уже открыл свою лавку. К полудню площадь пахла хлебом и солью, а дети снова "
    "гонялись за чайками."
)
CHINESE = "清晨的港口很安静，等了一夜的人们走到岸边迎接第一批渔船。没有人谈起那场风暴，他们清点木箱，修补船帆，再把鱼送到市场。"
HINDI = (
    "सुबह बंदरगाह शांत था और रात भर इंतज़ार करने वाले लोग पहली नावों से मिलने किनारे पर आए। "
    "किसी ने तूफ़ान की बात नहीं की।"
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\n\n\n a b c #",
        corpus.PROSE * 3000,
    ]
    ranks = vocabularies.parse_ranks(
        vocabularies.read_vocabulary(vocabularies.BYTE_RANKS_FILE)
    )
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabularies.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    quality_df = evaluate_quality(
        corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    )
    assert "Exchange" not in corpus.get_physical_plan(quality_df)
    for row in quality_df.collect():
        text = texts[row.doc_id] or ""
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(text)
        tokens = encoding.encode_ordinary(text)
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert row.n_tokens == len(tokens)
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )
        assert row.base_failed and not row.kept


def test_byte_fallback_share_matches_sentencepiece(spark):
    text = "abc\u1200\u1201\u1202de"
    model_proto = vocabularies.read_vocabulary(vocabularies.PIECE_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    fallback_text = model.decode(
        [piece for piece in model.encode(text) if model.is_byte(piece)]
    )
    row = evaluate_quality(corpus.make_documents(spark, [text])).first()
    assert row.fallback_share == len(fallback_text) / len(text) > 0


def test_low_quality_texts_are_rejected_with_expected_reason(spark):
    rng = random.Random(1)
    words = corpus.PROSE.split()
    # The low-quality texts are synthetic.
    expected_reasons = {
        corpus.PROSE: None,
        RUSSIAN: None,
        " ".join(words[:49]): "few_words",
        corpus.PROSE * 2: "repeated_words",
        " ".join(
            base64.b64encode(rng.randbytes(18)).decode() for _ in words
        ): "short_tokens",
        " ".join(word + "." * 32 for word in words): "long_tokens",
        " ".join(rng.choices(words[:9], k=80)): "low_entropy",
        " ".join(
            word + " |" * (i % 2) for i, word in enumerate(words)
        ): "dominant_token",
    }
    rules = QualityRules(
        script_bands={
            "Latin": QualityThresholds(1.8, 4.9, 0.1),
            "Cyrillic": QualityThresholds(1.4, 6, 0.1),
        }
    )
    quality_df = evaluate_quality(corpus.make_documents(spark, expected_reasons), rules)
    assert {row.text: row.reason for row in quality_df.collect()} == expected_reasons


def test_language_thresholds_override_script_thresholds(spark):
    rows = [
        (CHINESE, None),
        (HINDI, "hi"),
        (RUSSIAN, "ru"),
        (CHINESE, "en"),
        (HINDI + "\u1200", "xx"),
    ]
    docs = create_local_df(spark, rows, "text string, lang string").coalesce(1)
    thresholds = {**QualityRules().language_bands, "xx": QualityThresholds(0.1, 9, 0.0)}
    results = evaluate_quality(
        docs, QualityRules(min_words=1, language_bands=thresholds)
    ).collect()
    assert [(row.script, row.reason) for row in results] == [
        ("Han", None),
        ("Devanagari", None),
        ("Cyrillic", None),
        ("Han", "short_tokens"),
        ("Devanagari", "byte_fallback"),
    ]


def test_filter_evaluates_udf_once_and_preserves_rows(spark):
    rows = [(1, corpus.PROSE), (1, corpus.PROSE), (None, corpus.PROSE), (2, None)]
    docs = corpus.with_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    filtered_df = drop_low_quality(docs)
    assert corpus.get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == docs.collect()[:3]
    assert drop_low_quality(docs.limit(0)).collect() == []


def test_query_matches_sql_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = queries.quality_verdicts(spark, data_dir)
    corpus.assert_matches_sql(quality_df, queries.WORD_COUNTS_SQL, data_dir)
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    rows = quality_df.filter("NOT base_failed").join(labels_df, "doc_id").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)
