"""Column expressions that test whether a string was drawn at random from its alphabet.

Every test has the same null hypothesis: the characters are independent and uniform. A small
p-value therefore suggests a word, a path or a placeholder rather than a generated key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    cbrt,
    coalesce,
    col,
    exp,
    greatest,
    length,
    lit,
    log,
    position,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Each encoding's character classes and detection regex. The first match is used. Single-case
# alphabets require a digit and a letter, otherwise every long word would match them.
ENCODINGS = {
    "hex": ((digits, "abcdef"), "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$"),
    "upper_hex": ((digits, "ABCDEF"), "^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"),
    "base32": (("234567", ascii_uppercase), "^(?=.*[2-7])[2-7A-Z]+$"),
    "upper_base36": ((digits, ascii_uppercase), "^(?=.*[0-9])[0-9A-Z]+$"),
    "base36": ((digits, ascii_lowercase), "^(?=.*[0-9])[0-9a-z]+$"),
    "base62": ((digits, ascii_uppercase, ascii_lowercase), "^[0-9A-Za-z]+$"),
    "base64": (("+/" + digits, ascii_uppercase, ascii_lowercase), ""),
}
P_VALUE_COLUMNS = ("p_symbols", "p_classes", "p_runs", "p_serial")

# Abramowitz and Stegun 26.2.17, highest power first.
_NORMAL_TAIL_COEFFICIENTS = (
    1.330274429,
    -1.821255978,
    1.781477937,
    -0.356563782,
    0.319381530,
)
_MIN_P_VALUE = 1e-60


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function, ``P(Z > z)``."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = reduce(
        lambda acc, coeff: (acc + coeff) * t, _NORMAL_TAIL_COEFFICIENTS, lit(0.0)
    )
    tail_prob = exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.abs((z < 0).cast("double") - tail_prob)


def _chi_squared_to_z_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transform."""
    variance = 2 / (9 * dof)
    return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)


def fisher_combined_p_value(p_values: Sequence[Column]) -> Column:
    """Combine p-values using Fisher's method."""
    half_chi2 = -sum(log(greatest(p, lit(_MIN_P_VALUE))) for p in p_values)
    return exp(-half_chi2) * sum(
        half_chi2**k / math.factorial(k) for k in range(len(p_values))
    )


def _array_sum(values: Column, func) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))


def _infer_encoding(token: Column) -> Column:
    def to_struct(name: str, classes: Sequence[str]) -> Column:
        return struct(
            lit(name).alias("name"), array(*map(lit, classes)).alias("classes")
        )

    matches = (
        when(token.rlike(pattern), to_struct(name, c))
        for name, (c, pattern) in ENCODINGS.items()
    )
    return coalesce(*matches)


def _compute_z_scores() -> dict[str, Column]:
    token = col("_token")
    classes = col("_encoding.classes")
    ranks = col("_ranks")
    n = length(token).cast("double")
    k = length("_alphabet").cast("double")

    def count_occurrences(characters: Column) -> Column:
        return n - length(call_function("translate", token, characters, lit("")))

    def uniformity_z_score(bins: Column) -> Column:
        weighted_squares = _array_sum(
            bins, lambda chars: count_occurrences(chars) ** 2 / length(chars)
        )
        return _chi_squared_to_z_score(weighted_squares * k / n - n, size(bins) - 1)

    # Ranks are centred, so adjacent ranks on opposite sides of the median have a negative product.
    n_pairs = size(ranks) - 1
    products = zip_with(
        F.slice(ranks, 1, n_pairs), F.slice(ranks, 2, n_pairs), lambda a, b: a * b
    )
    n_sign_changes = size(F.filter(products, lambda product: product < 0))
    return {
        "p_symbols": uniformity_z_score(regexp_extract_all("_alphabet", lit("."), 0)),
        "p_classes": uniformity_z_score(classes),
        "p_runs": (2 * n_sign_changes - n_pairs) / sqrt(n_pairs),
        "p_serial": _array_sum(products, lambda product: product)
        / ((k * k - 1) / 12)
        / sqrt(n_pairs),
    }


def with_randomness_tests(df: DataFrame, token: Column) -> DataFrame:
    """Add the inferred ``encoding`` of ``token``, a p-value per test, and the combined value ``p``.

    ``token`` must have at least two characters, all from the standard or URL-safe base64 alphabet.
    The tests are chi-squared on the symbols and on their classes (which has power on far shorter
    strings), runs above and below the alphabet's median, and lag-1 serial correlation.
    """
    median_rank = (length("_alphabet") + 1) / 2
    characters = regexp_extract_all("_token", lit("."), 0)
    ranks = transform(characters, lambda c: position(c, col("_alphabet")) - median_rank)
    return (
        df.withColumn("_token", translate(token, "-_", "+/"))
        .withColumn("_encoding", _infer_encoding(col("_token")))
        .withColumn("_alphabet", array_join("_encoding.classes", ""))
        .withColumn("_ranks", ranks)
        .withColumns(_compute_z_scores())
        .select(
            *df.columns,
            col("_encoding.name").alias("encoding"),
            *(
                normal_tail(col(test)).alias(test)
                for test in ("p_symbols", "p_classes")
            ),
            *(
                (2 * normal_tail(F.abs(test))).alias(test)
                for test in ("p_runs", "p_serial")
            ),
        )
        .withColumn(
            "p", fisher_combined_p_value([col(test) for test in P_VALUE_COLUMNS])
        )
    )
