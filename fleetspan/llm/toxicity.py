"""Toxicity scoring with a weighted lexicon.

The score is a logistic function of the total weight of matched terms per hundred words. The default
lexicon is a short list of English insults that works without training. Fitting on labeled documents
adjusts its weights and adds terms from other languages and communities.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    size,
    struct,
    transform,
    xxhash64,
)

from fleetspan.llm.batches import (
    ArrayFunction,
    apply_sliced,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)
from fleetspan.llm.lexicon import (
    SENTENCE_MARK,
    UNSPACED_SCRIPT_PATTERN,
    TextNormalizer,
    TermMatcher,
    count_words,
)
from fleetspan.runtime import materialize

# Insults and threats by weight. One term of weight 4 is enough to flag a short comment.
TERMS_BY_WEIGHT = {
    8.0: "kill yourself, go die, fuck you, fuck off, piece of shit, nobody likes you",
    5.0: "idiot, idiots, moron, morons, imbecile, cretin, scum, scumbag, asshole, bastard, bitch, "
    "dumbass, loser, losers, shut up, screw you",
    4.0: "stupid, pathetic, worthless, disgusting, dumb, jerk",
    2.0: "trash, garbage, clown, fool, ugly, filthy, useless",
}
# Allowlist of phrases in which the terms above are harmless.
EXCEPTION_PHRASES = (
    "trash can",
    "trash bag",
    "trash collection",
    "take out the trash",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "pond scum",
    "soap scum",
    "clown fish",
    "circus clown",
    "idiot proof",
    "april fool",
    "dumb terminal",
    "ugly duckling",
)
TERM_WEIGHTS = {
    term: weight
    for weight, terms in TERMS_BY_WEIGHT.items()
    for term in terms.split(", ")
}

# Added to every text's word count, so that one term cannot dominate the score of a very short text.
SMOOTHING_WORDS = 100

_SPARSITY = 0.05
_SHRINKAGE = 0.02
_FIT_STEPS = 1500
_SCORE_SCHEMA = "hits array<int>, per_word double, score double"


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the bias (the log-odds of a text with no matches)."""

    terms: Mapping[str, float] = field(default_factory=TERM_WEIGHTS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    bias: float = -4.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _make_scorer(
    terms: dict[str, float], exceptions: list[str], bias: float
) -> ArrayFunction:
    matcher = TermMatcher(list(terms), exceptions)
    weights = np.array(list(terms.values()), float)

    def score(texts: pa.Array) -> pa.StructArray:
        hits, word_counts = zip(
            *((matcher(text), count_words(text)) for text in texts.to_pylist())
        )
        length_norm = 100 / (np.array(word_counts) + SMOOTHING_WORDS)
        weight_sums = np.array(
            [weights[term_ids].sum() if term_ids else 0.0 for term_ids in hits]
        )
        scores = _sigmoid(bias + weight_sums * length_norm)
        columns = [pa.array(hits, pa.list_(pa.int32())), length_norm, scores]
        return pa.StructArray.from_arrays(columns, ["hits", "per_word", "score"])

    return score


def _build_score_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    scorer = cache_per_worker(
        spark, _make_scorer, dict(lexicon.terms), list(lexicon.exceptions), lexicon.bias
    )
    return apply_sliced(scorer, sanitize_text(), _SCORE_SCHEMA)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the match count ``n_terms``, without a shuffle.

    The score depends only on the text, so duplicate rows and null ids get no special handling. A
    text with no matches, including an empty or null one, scores the lexicon's base rate. A very long
    text is scanned in full, and its matches are normalized by its length. Existing columns with the
    same names are overwritten.
    """
    score_structs = transform(
        array(_build_score_column(docs.sparkSession, lexicon)),
        lambda result: struct(
            result["score"].alias("score"), size(result["hits"]).alias("n_terms")
        ),
    )
    return with_struct_fields(docs, score_structs[0])


def _make_term_extractor() -> ArrayFunction:
    """Build an extractor of each text's distinct words, plus character bigrams in unspaced scripts."""
    normalize = TextNormalizer()
    find_bigrams = re.compile(
        f"(?=({UNSPACED_SCRIPT_PATTERN} {UNSPACED_SCRIPT_PATTERN}))"
    ).findall

    def extract_terms(text: str) -> list[str]:
        normalized = normalize(text)
        return list({*normalized.split(), *find_bigrams(normalized)} - {SENTENCE_MARK})

    return lambda texts: pa.array(
        list(map(extract_terms, texts.to_pylist())), pa.list_(pa.string())
    )


def _select_candidate_terms(examples: DataFrame, toxic_fraction: float) -> list[str]:
    """Return the words that occur in at least two toxic examples and mostly in toxic ones."""
    extractor = cache_per_worker(examples.sparkSession, _make_term_extractor)
    words = apply_sliced(extractor, sanitize_text(), "array<string>")
    toxic_count = col("toxic")
    candidates = (
        examples.select("toxic", words.alias("words"))
        .select("toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("n"))
        .filter(
            (toxic_count >= 2) & (toxic_count / col("n") > (1 + toxic_fraction) / 2)
        )
    )
    return sorted(word for (word,) in candidates.select("word").collect())


def _fit_weights(examples: pa.Table, base_lexicon: Lexicon) -> Lexicon:
    """Logistic regression with non-negative weights, which stay near ``start`` without evidence.

    A word that merely accompanies stronger terms explains nothing more, and so keeps no weight.
    """
    hits = examples["hits"].combine_chunks()
    example_idx = pc.list_parent_indices(hits).to_numpy()
    term_idx = hits.flatten().to_numpy()
    feature_values = examples["per_word"].to_numpy()[example_idx]
    labels = examples["toxic"].to_numpy()
    prior = np.array([*base_lexicon.terms.values(), base_lexicon.bias])
    lower_bounds = np.append(np.zeros(len(prior) - 1), -np.inf)

    def sum_per_parameter(example_values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            term_idx, feature_values * example_values[example_idx], len(prior) - 1
        )
        return np.append(sums, example_values.sum())

    # Accelerated projected gradient descent. Step sizes are the inverse of a bound on the curvature.
    curvature = (
        sum_per_parameter(1 + np.bincount(example_idx, feature_values, len(labels))) / 4
        + _SHRINKAGE
    )
    params = lookahead = prior
    for step in range(_FIT_STEPS):
        scores = _sigmoid(
            lookahead[-1]
            + np.bincount(
                example_idx, feature_values * lookahead[term_idx], len(labels)
            )
        )
        penalty_grad = _SHRINKAGE * (lookahead - prior) + _SPARSITY * (prior == 0)
        updated = np.maximum(
            lookahead - (sum_per_parameter(scores - labels) + penalty_grad) / curvature,
            lower_bounds,
        )
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    terms = {
        word: weight
        for word, weight in zip(base_lexicon.terms, params.round(4).tolist())
        if weight
    }
    return replace(base_lexicon, terms=terms, bias=round(float(params[-1]), 4))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 30_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` to predict ``labels``, which has ``doc_id`` and ``toxic``.

    Training uses at most ``max_examples`` labeled documents, sampled by a hash of their id. Every
    word associated with toxic examples becomes a candidate term in its normalized form, and
    regularization alone decides which ones keep a nonzero weight. Label rows containing a null are
    ignored, and a document with conflicting labels counts as toxic. ``base_lexicon`` is returned
    unchanged unless both classes are present.
    """
    sampled_labels = materialize(
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    toxic_fraction = sampled_labels.agg(avg("toxic")).first()[0]
    if toxic_fraction in (None, 0, 1):
        return base_lexicon
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    normalize = TextNormalizer()
    base_terms = {
        normalize(term).strip(): weight for term, weight in base_lexicon.terms.items()
    }
    candidate_terms = dict.fromkeys(
        _select_candidate_terms(examples, toxic_fraction), 0.0
    )
    extended = replace(base_lexicon, terms=candidate_terms | base_terms)
    scored = with_struct_fields(
        examples, _build_score_column(docs.sparkSession, extended)
    )
    deduplicated = scored.groupBy("doc_id").agg(
        F.max(struct("hits", "per_word", "toxic")).alias("row")
    )
    return _fit_weights(
        deduplicated.select("doc_id", "row.*").toArrow().sort_by("doc_id"), extended
    )
