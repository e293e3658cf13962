"""Training for the paragraph classifier used by the license scan.

The model is a multinomial logistic regression over binary unigram and bigram features, with L1
regularization for sparsity. It is trained on a size-capped list of labeled paragraphs, generated
from the templates by default, and its probabilities are calibrated on a held-out set.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, product

import numpy as np

from fleetspan.llm.license_examples import UNKNOWN, generate_training_examples
from fleetspan.llm.license_templates import CLAUSES, NAMES, SHORT_NAMES

Templates = Mapping[str, Sequence[str]]

# Tokens are runs of these characters, after lowercasing and replacing "licence" with "license".
WORD_CHARACTERS = "a-z0-9"
SPELLING_REPLACEMENT = ("licence", "license")

# N-grams made up entirely of stop words occur in any prose, so they are not used as features.
STOP_WORDS = frozenset(
    "a an and any are as at be by for from in is it no of on or that the this to was with".split()
)

_PENALTY, _FIT_STEPS, _STEP_SIZE = 5e-5, 250, 8.0
# Minimum fraction of examples an n-gram must occur in to be a feature. Template n-grams are exempt.
_MIN_SHARE = 0.003


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier. ``weights`` has shape (n-grams, families); family 0 is ``unknown``."""

    families: list[str]
    ngrams: list[str]
    weights: np.ndarray
    biases: np.ndarray
    names: Templates
    short_names: Templates
    clauses: Templates


def tokenize_paragraph(paragraph: str) -> list[str]:
    """Split a paragraph into normalized word tokens."""
    return re.findall(
        f"[{WORD_CHARACTERS}]+", paragraph.lower().replace(*SPELLING_REPLACEMENT)
    )


def ngrams_of(paragraph: str) -> set[str]:
    """Return the paragraph's unigrams and bigrams, excluding those with only stop words."""
    words = tokenize_paragraph(paragraph)
    ngrams = [*zip(words), *pairwise(words)]
    return {" ".join(ngram) for ngram in ngrams if not STOP_WORDS.issuperset(ngram)}


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights by accelerated proximal gradient descent.

    The last feature is the constant bias term and is not regularized.
    """
    threshold = np.append(np.full(features.shape[1] - 1, _PENALTY * _STEP_SIZE), 0)[
        :, None
    ]
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for step in range(_FIT_STEPS):
        updated = lookahead - _STEP_SIZE / len(targets) * features.T.dot(
            _softmax(features @ lookahead) - targets
        )
        updated = (
            np.sign(updated) * np.maximum(np.abs(updated) - threshold, 0)
        ).astype(np.float32)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights.astype(float)


def _calibrate_weights(
    weights: np.ndarray, features: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Apply the temperature and ``unknown`` bias offset with the lowest log loss (grid search)."""

    def adjust_weights(temperature: float, offset: float) -> np.ndarray:
        result = weights / temperature
        result[-1, 0] += offset
        return result

    def log_loss(candidate: np.ndarray) -> float:
        return -np.log(
            (_softmax(features @ candidate) * targets).sum(axis=1) + 1e-12
        ).sum()

    grid = product((1, 0.85, 1.2, 0.7, 1.5, 0.5, 2), (0, -0.5, 0.5, -1, 1, -2, 2))
    return min((adjust_weights(*params) for params in grid), key=log_loss)


def _collect_template_ngrams(*templates: Templates) -> set[str]:
    texts = (
        text
        for by_family in templates
        for texts in by_family.values()
        for text in texts
    )
    return set().union(*map(ngrams_of, texts))


def train_license_model(
    examples: Sequence[tuple[str, str]],
    names: Templates = NAMES,
    short_names: Templates = SHORT_NAMES,
    clauses: Templates = CLAUSES,
    max_examples: int = 20_000,
) -> LicenseModel:
    """Train on ``(family, paragraph)`` examples, for the families in ``names`` or ``clauses``.

    Samples at most ``max_examples`` and holds out a quarter of them for calibration. Examples of
    any other family are labeled ``unknown``.
    """
    families = [UNKNOWN, *sorted({*names, *clauses})]
    sampled = random.Random(0).sample(list(examples), min(len(examples), max_examples))
    counts = Counter(
        ngram for _, paragraph in sampled for ngram in ngrams_of(paragraph)
    )
    frequent = {
        ngram for ngram, count in counts.items() if count >= _MIN_SHARE * len(sampled)
    }
    ngrams = sorted(frequent | _collect_template_ngrams(names, short_names, clauses))
    ngram_ids = {ngram: index for index, ngram in enumerate(ngrams)}

    features = np.zeros((len(sampled), len(ngrams) + 1), np.float32)
    targets = np.zeros((len(sampled), len(families)), np.float32)
    for row, (family, paragraph) in enumerate(sampled):
        features[
            row,
            [
                *(
                    ngram_ids[ngram]
                    for ngram in ngrams_of(paragraph) & ngram_ids.keys()
                ),
                -1,
            ],
        ] = 1
        targets[row, families.index(family) if family in families else 0] = 1
    n_holdout = len(sampled) // 4
    weights = _fit(features[n_holdout:], targets[n_holdout:])
    weights = _calibrate_weights(
        weights, features[:n_holdout], targets[:n_holdout]
    ).round(3)
    # Always keep "license": the scan drops paragraphs with no features and would miss such titles.
    required = _collect_template_ngrams(clauses) | {SPELLING_REPLACEMENT[1]}
    vocabulary = [
        ngram
        for ngram in ngrams
        if weights[ngram_ids[ngram]].any() or ngram in required
    ]
    ngram_weights = weights[[ngram_ids[ngram] for ngram in vocabulary]]
    return LicenseModel(
        families, vocabulary, ngram_weights, weights[-1], names, short_names, clauses
    )


@cache
def default_model() -> LicenseModel:
    """Return the cached model trained on the built-in templates."""
    return train_license_model(generate_training_examples())
