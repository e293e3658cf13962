"""Document quality filtering based on tokeniser fertility.

A vocabulary trained on high-quality text is a cheap model of that text. Prose has several
characters per token, rarely needs byte fallback and uses many distinct tokens. Encoded data and
mojibake split into short tokens, while menus, tables and spam repeat a few tokens.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, log2, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from fleetspan.llm.batches import (
    apply_sliced,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)
from fleetspan.llm.vocabularies import (
    BYTE_RANKS_FILE,
    PIECE_MODEL_FILE,
    make_tiktoken_encoder,
    read_vocabulary,
)
from fleetspan.llm.words import split_words

WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

SCRIPTS = {
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Arabic": r"\p{Arabic}",
    "Hebrew": r"\p{Hebrew}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
}
OTHER_SCRIPT, NO_SCRIPT = "Other", "None"

# Entropy grows with text length up to about this many tokens, then levels off.
ENTROPY_HORIZON = 512


@dataclass(frozen=True)
class QualityThresholds:
    """Accepted metric ranges for natural-language text. All bounds are inclusive."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy_ratio: float = 0.62
    min_collision_entropy: float = 4.5


# Loose thresholds for the default vocabularies, which cover some scripts much better than others.
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.8, 8.0, 0.1),
    "Cyrillic": QualityThresholds(1.4, 6.0, 0.1),
    "Greek": QualityThresholds(1.2, 6.0, 0.2),
    "Arabic": QualityThresholds(1.1, 6.0, 0.2),
    "Hebrew": QualityThresholds(1.0, 6.0, 0.2, min_collision_entropy=4.0),
    "Devanagari": QualityThresholds(0.6, 4.0, 0.3, 0.4, 2.5),
    "Thai": QualityThresholds(0.7, 4.0, 0.3, 0.5, 3.5),
    "Hangul": QualityThresholds(0.8, 4.0, 0.5),
    "Han": QualityThresholds(0.5, 4.0, 0.5),
    OTHER_SCRIPT: QualityThresholds(0.3, 6.0, 1.0, 0.25, 1.5),
    NO_SCRIPT: QualityThresholds(1.8, 8.0, 0.1),
}
# The vocabularies cover English best, so its thresholds can be stricter.
LANGUAGE_THRESHOLDS = {"en": QualityThresholds(2.1, 8.0, 0.05)}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Thresholds are looked up by ``lang``, falling back to the script."""

    min_words: int = 50
    max_repeat_percent: int = 50
    language_bands: Mapping[str, QualityThresholds] = field(
        default_factory=LANGUAGE_THRESHOLDS.copy
    )
    script_bands: Mapping[str, QualityThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )
    ranks: str = BYTE_RANKS_FILE
    piece_model: str = PIECE_MODEL_FILE


_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_tokens",
)
_RATE_COLUMNS = (
    "chars_per_token",
    "fallback_share",
    "token_entropy",
    "collision_entropy",
)
_METRICS_TYPE = pa.struct(
    [(name, pa.int64()) for name in _COUNT_COLUMNS]
    + [(name, pa.float64()) for name in _RATE_COLUMNS]
    + [("script", pa.string())]
)


def _count_repeated_words(word_ids: np.ndarray, vocabulary_size: int) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    bigrams = word_ids[:-2] * vocabulary_size + word_ids[1:-1]
    if vocabulary_size**REPEAT_WINDOW >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocabulary_size + word_ids[2:]
    order = trigrams.argsort()
    duplicate_idx = np.flatnonzero(trigrams[order[1:]] == trigrams[order[:-1]])
    covered = np.zeros(len(word_ids), bool)
    for starts in (order[duplicate_idx], order[duplicate_idx + 1]):
        covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.count_nonzero(covered)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _compute_entropies(tokens: np.ndarray) -> tuple[float, float]:
    """Return Shannon and collision entropy. The latter is far more sensitive to a dominant token."""
    if not len(tokens):
        return 0.0, 0.0
    probs = np.unique(tokens, return_counts=True)[1] / len(tokens)
    return abs(probs @ np.log2(probs)), abs(np.log2(probs @ probs))


class _MetricsCalculator:
    """Computes text metrics using a byte-level vocabulary and a byte-fallback SentencePiece model."""

    _SCRIPT_NAMES = (*SCRIPTS, OTHER_SCRIPT)
    _SPACE, _SYMBOL, _REST = range(len(_SCRIPT_NAMES), len(_SCRIPT_NAMES) + 3)

    def __init__(self, ranks: bytes, piece_model: bytes) -> None:
        self._encode = make_tiktoken_encoder(ranks)
        # Lookup table by code point: 2 * character category, plus 1 if it needs byte fallback.
        self._classes = 2 * self._kinds() + self._falls_back(piece_model)

    def _kinds(self) -> np.ndarray:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "replace")
        categories = np.full(len(code_points), self._REST, np.uint8)
        for script, pattern in {OTHER_SCRIPT: r"\p{L}", **SCRIPTS}.items():
            for match in regex.finditer(f"{pattern}+", characters):
                categories[match.start() : match.end()] = self._SCRIPT_NAMES.index(
                    script
                )
        categories[list(map(ord, WHITESPACE))] = self._SPACE
        categories[list(map(ord, SYMBOLS))] = self._SYMBOL
        return categories

    @staticmethod
    def _falls_back(piece_model: bytes) -> np.ndarray:
        """Flag non-whitespace code points that need byte fallback, i.e. have no piece in the model."""
        model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [*model.id_to_piece(list(range(len(model)))), *WHITESPACE]
        missing = np.ones(sys.maxunicode + 1, np.uint8)
        missing[[ord(piece) for piece in pieces if len(piece) == 1]] = 0
        return missing

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = split_words(texts)
        tokens = self._encode(texts)
        rows = zip(
            texts.to_pylist(),
            np.split(words.indices.to_numpy().astype(np.int64), word_offsets[1:-1]),
            np.split(tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:-1]),
        )
        return pa.array(
            [self._measure(*row, len(words.dictionary)) for row in rows], _METRICS_TYPE
        )

    def _measure(
        self, text: str, word_ids: np.ndarray, tokens: np.ndarray, vocabulary_size: int
    ) -> dict:
        classes = self._classes.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        class_counts = np.bincount(classes, minlength=2 * self._REST + 2)
        category_counts = (class_counts[::2] + class_counts[1::2]).tolist()
        script_counts = category_counts[: self._SPACE]
        max_count = max(script_counts)
        entropy, collision_entropy = _compute_entropies(tokens)
        return {
            "n_words": len(word_ids),
            "word_chars": len(text) - category_counts[self._SPACE],
            "n_symbols": category_counts[self._SYMBOL],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(word_ids, vocabulary_size),
            "n_tokens": len(tokens),
            "chars_per_token": len(text) / max(len(tokens), 1),
            "fallback_share": class_counts[1::2].sum() / max(len(text), 1),
            "token_entropy": entropy,
            "collision_entropy": collision_entropy,
            "script": (
                self._SCRIPT_NAMES[script_counts.index(max_count)]
                if max_count
                else NO_SCRIPT
            ),
        }


def _lookup_thresholds(
    key: Column, thresholds_by_key: Mapping[str, QualityThresholds]
) -> Column:
    result = lit(None)
    for name, thresholds in thresholds_by_key.items():
        fields = (
            lit(float(value)).alias(field_name)
            for field_name, value in asdict(thresholds).items()
        )
        result = when(key == name, struct(*fields)).otherwise(result)
    return result


def _first_threshold_violation(thresholds: Column) -> Column:
    chars_per_token = col("chars_per_token")
    max_entropy = log2(least(col("n_tokens"), lit(ENTROPY_HORIZON)))
    return (
        when(chars_per_token < thresholds["min_chars_per_token"], "short_tokens")
        .when(chars_per_token > thresholds["max_chars_per_token"], "long_tokens")
        .when(col("fallback_share") > thresholds["max_fallback_share"], "byte_fallback")
        .when(
            col("token_entropy") < thresholds["min_entropy_ratio"] * max_entropy,
            "low_entropy",
        )
        .when(
            col("collision_entropy") < thresholds["min_collision_entropy"],
            "dominant_token",
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each row, in one pass without a shuffle.

    Words are separated by ASCII whitespace. The added columns are:

    * ``n_words``, ``word_chars``, ``n_symbols``; ``n_dup_lines``, the non-blank lines that
      duplicate an earlier line; ``n_repeat_words``, the words covered by a repeated trigram.
    * ``n_tokens``, ``chars_per_token``, and ``token_entropy`` and ``collision_entropy`` in bits,
      under the byte-level vocabulary; ``fallback_share``, the fraction of characters that need byte
      fallback in the SentencePiece model; and ``script``, the most frequent script among letters.
    * ``base_failed`` if there are too few words or too many repeated words, ``reason`` for the
      first failed rule, and ``kept`` if all rules pass.

    Rows are evaluated independently, so duplicate rows and null ids need no special handling. Empty
    or null text has zero metrics and fails the minimum word count. If ``lang`` is null or missing,
    the script's thresholds apply, with ties between scripts broken by their order in ``SCRIPTS``.
    If no thresholds match, only the word rules apply. Long texts are not truncated and use memory
    proportional to their length. The added columns overwrite input columns of the same name.
    """
    vocabularies = read_vocabulary(rules.ranks), read_vocabulary(rules.piece_model)
    get_calculator = cache_per_worker(
        docs.sparkSession, _MetricsCalculator, *vocabularies
    )
    schema = from_arrow_type(_METRICS_TYPE).simpleString()

    lang = col("lang") if "lang" in docs.columns else lit(None)
    thresholds = coalesce(
        _lookup_thresholds(lang, rules.language_bands),
        _lookup_thresholds(col("script"), rules.script_bands),
        _lookup_thresholds(
            lit(""), {"": QualityThresholds(0.0, np.inf, 1.0, 0.0, 0.0)}
        ),
    )
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    reason = when(is_too_short, "few_words").when(is_repetitive, "repeated_words")
    return (
        with_struct_fields(docs, apply_sliced(get_calculator, sanitize_text(), schema))
        .withColumn("base_failed", is_too_short | is_repetitive)
        .withColumn("reason", reason.otherwise(_first_threshold_violation(thresholds)))
        .withColumn("kept", col("reason").isNull())
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    input_cols = [name for name in ("text", "lang") if name in docs.columns]
    evaluated = evaluate_quality(
        docs.select(*input_cols, struct("*").alias("row")), rules
    )
    return evaluated.where("kept").select("row.*")
