"""Secret detection using known regex patterns and statistical randomness tests.

Every long run of key-like characters is a candidate and goes through a suite of randomness tests.
A candidate is cleared if randomness is rejected, and reported otherwise. Each cleared candidate is
a discovery in the Benjamini-Hochberg sense, so only about ``false_discovery_rate`` of all strings
cleared in a corpus are expected to be real keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    desc,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetspan.functions.frames import all_rows, rows_so_far
from fleetspan.llm.batches import sanitize_text
from fleetspan.llm.randomness import with_randomness_tests
from fleetspan.runtime import materialize

# Known secret formats: a credential assignment, a cloud access key id, and a long hex string.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
MIN_ASSIGNED_CHARS = 8
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# P-values are rounded up into this many bins per power of ten. Rounding up keeps them valid, and
# binning lets a bounded-size histogram represent all of them.
_BINS_PER_DECADE = 20


def _find_pattern_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start``, ``end`` and ``match`` for each leftmost regex match.

    Splitting on a pattern yields the gaps between its matches, and a running sum of gap and match
    lengths gives the offsets. Only texts with a match are split, and only the matches are shuffled.
    """
    text = col("text")
    match_structs = (
        struct(
            lit(kind).alias("kind"),
            lit(pattern).alias("pattern"),
            regexp_extract_all(text, lit(pattern), 0).alias("match"),
        )
        for kind, pattern in patterns.items()
    )
    gap_lengths = transform(split(text, col("pattern")), lambda gap: length(gap))
    match_window = Window.partitionBy("doc_id", "version", "kind").orderBy("pos")
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .select("doc_id", "text", inline(array(*match_structs)))
        .filter(size("match") > 0)
        .select(
            "doc_id",
            xxhash64(text).alias("version"),
            "kind",
            "match",
            gap_lengths.alias("gap"),
        )
        .select("doc_id", "version", "kind", posexplode(arrays_zip("match", "gap")))
        .select("doc_id", "version", "kind", "pos", "col.*")
        .filter(col("match").isNotNull())
        .distinct()
        .withColumn(
            "end", F.sum(col("gap") + length("match")).over(rows_so_far(match_window))
        )
        .select(
            "doc_id",
            "kind",
            (col("end") - length("match")).alias("start"),
            "end",
            "match",
        )
    )


def _p_value_bin() -> Column:
    return floor(-log10("p") * _BINS_PER_DECADE)


def _compute_fdr_cutoffs(
    candidates: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the bin of the largest cleared p-value for each encoding and length class.

    The FDR is controlled separately per group, since the power of the tests depends on both.
    Structure is much easier to detect in longer strings, so each doubling in length divides the
    target rate by ten. The result has at most 31 rows per encoding.
    """
    p_value_window = Window.partitionBy("encoding", "length_class").orderBy(
        desc("step")
    )
    rank, total = (
        F.sum("count").over(frame(p_value_window)) for frame in (rows_so_far, all_rows)
    )
    target_fdr = false_discovery_rate * 10.0 ** -col("length_class")
    return (
        candidates.groupBy("encoding", "length_class", _p_value_bin().alias("step"))
        .count()
        .withColumn("limit", target_fdr * rank / total)
        .filter(10.0 ** (-col("step") / _BINS_PER_DECADE) <= col("limit"))
        .groupBy("encoding", "length_class")
        .agg(F.min("step").alias("cleared_from"))
    )


def find_secrets(
    docs: DataFrame, min_random_chars: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return one row per detected secret, with ``doc_id``, ``kind``, ``start`` and ``end``.

    Offsets are in code points, and ``end`` is exclusive. Spans of the same kind never overlap, but
    spans of different kinds may. Spans of kind ``random`` also have their inferred ``encoding`` and
    the p-value ``p`` of the randomness tests. The secret values are neither returned nor stored.

    Null and empty texts produce no rows. Duplicate rows are reported once. Different texts that
    share an id, which may be null, are each reported under that id. Very long texts are scanned in
    full. Other columns are ignored, regardless of their names.
    """
    candidate_pattern = f"[A-Za-z0-9+/_-]{{{max(min_random_chars, 2)},}}={{0,2}}"
    assigned_value = regexp_extract("match", SECRET_PATTERNS["assign"], 2)
    matches = _find_pattern_matches(
        docs, {**SECRET_PATTERNS, RANDOM_KIND: candidate_pattern}
    ).filter((col("kind") != "assign") | (length(assigned_value) >= MIN_ASSIGNED_CHARS))
    token = when(col("kind") == RANDOM_KIND, rtrim("match", lit("=")))
    length_class = floor(log2(length(token) / min_random_chars)).alias("length_class")
    output_columns = ["doc_id", "kind", "start", "end", "encoding", "p"]
    spans = materialize(
        with_randomness_tests(matches, token)
        .withColumn("p", when(col("kind") == RANDOM_KIND, col("p")))
        .select(*output_columns, length_class)
    )
    cutoffs = _compute_fdr_cutoffs(
        spans.filter(col("kind") == RANDOM_KIND), false_discovery_rate
    )
    return (
        spans.join(broadcast(cutoffs), ["encoding", "length_class"], "left")
        .filter(col("cleared_from").isNull() | (_p_value_bin() < col("cleared_from")))
        .select(output_columns)
    )
