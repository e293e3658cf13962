"""License notice detection using a trained paragraph classifier.

Each paragraph's n-grams are joined with the model's features to compute a probability per license
family. A prediction is confirmed only if the paragraph also matches a template of that family: its
name as a title, in a tag or after a non-negated grant, or one of its standard clauses. Evidence
from confirmed paragraphs is then aggregated per document. The scan uses only built-in Spark
expressions, and shuffles only the feature IDs of paragraphs with at least one feature.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    exp,
    from_json,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fleetspan.functions.rows import projection_barrier
from fleetspan.llm.batches import sanitize_text
from fleetspan.llm.joins import join_to_documents
from fleetspan.llm.license_examples import UNKNOWN
from fleetspan.llm.license_model import (
    SPELLING_REPLACEMENT,
    WORD_CHARACTERS,
    LicenseModel,
    default_model,
    ngrams_of,
    tokenize_paragraph,
)
from fleetspan.llm.license_templates import (
    CONNECTING_WORDS,
    GRANTS,
    NEGATION_TERMINATORS,
    NEGATIONS,
    PROPRIETARY,
    TAGS,
)

# Split on blank lines or a line break after the end of a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?<=[.!?\n]\r?\n)\s*"

# Document-level evidence weight per template type. Grants are weighted lowest because license
# texts often mention grants under other licenses.
EVIDENCE_WEIGHTS = {"title": 8.0, "clause": 4.0, "tag": 4.0, "grant": 1.0}
# An unrecognized license title counts as evidence for the unknown class. Without a version it
# could be any heading, so it then only counts within the first few paragraphs.
FOREIGN_TITLE_STRENGTH, TITLE_PARAGRAPHS = 3.0, 3
# A document's own notice comes first, so its first paragraph gets this much extra weight.
OPENING_BONUS = 100.0

# Matches a short phrase ending in "license", excluding URLs and references such as "see license".
_GENERIC_TITLE_PATTERN = (
    r"^ (?:(?!(?:https?|www|see|this|that|is|under) )\w+ ){1,7}"
    r"(?<! (?:a|and|of|the) )license (?:agreement )?"
)


def _typed_literal(value, schema: str) -> Column:
    """Embed model data in the query plan as a literal. Its size is independent of the corpus."""
    return from_json(lit(json.dumps(value)), schema)


def _build_alternation_pattern(phrases: Iterable[str]) -> str:
    """Build a regex alternation of the normalized phrases, longest first."""
    normalized = {" ".join(tokenize_paragraph(phrase)) for phrase in phrases}
    return f"(?:{'|'.join(sorted(normalized, key=lambda phrase: (-len(phrase), phrase))) or '(?!)'})"


def _map_names_to_families(names: Mapping[str, Sequence[str]]) -> dict[str, str]:
    return {
        " ".join(tokenize_paragraph(name)): family
        for family in names
        for name in names[family]
    }


def _normalize_text(text: Column, keep: str = "") -> Column:
    """Pad with spaces and collapse runs of non-word characters, except ``keep``, to one space."""
    padded = concat(lit(" "), text, lit(" "))
    return regexp_replace(padded, f"[^{WORD_CHARACTERS}{keep}]+", " ")


def _strip_negated_grants() -> Column:
    """Return the normalized paragraph without negated grants, or "" if it has no grant phrase."""
    grant = _build_alternation_pattern(GRANTS).replace(" ", r"\W+")
    scope = rf"(?:(?!\b{_build_alternation_pattern(NEGATION_TERMINATORS)}\b)[^.,;:!?]){{0,80}}?"
    negated = rf"(?:\b{_build_alternation_pattern(NEGATIONS)}|n['\u2019]t)\b{scope}\b{grant}\b"
    stripped = _normalize_text(regexp_replace("body", negated, " "))
    return when(col("body").rlike(grant), stripped).otherwise("")


def _match_family_names(model: LicenseModel) -> Column:
    """Return a struct of the families matched per template type, plus an ``is_title`` flag."""
    full_names = _map_names_to_families(model.names)
    short_names = _map_names_to_families(model.short_names)
    family_by_name = _typed_literal(short_names | full_names, "map<string, string>")
    full_name = _build_alternation_pattern(full_names)
    any_name = _build_alternation_pattern(short_names | full_names)
    filler = (
        f"(?: (?:{_build_alternation_pattern(CONNECTING_WORDS)}|v?[0-9]+)){{0,12}}?"
    )
    grant = f"(?:licensed under|{_build_alternation_pattern(GRANTS)}(?={filler} {full_name} ))"
    version = "v?[0-9]|v |version "
    # Use an atomic group to prevent backtracking to a shorter name.
    title = f"(?:the )?(?:gnu )??(?>({full_name}) )(?:$|{version}|(?:license|copyright|{any_name}) )"

    line = concat(lit(" "), array_join("words", " "), lit(" "))
    tags = regexp_extract_all(
        "body", lit(f"(?:{'|'.join(TAGS).lower()})(.{{0,80}})"), 1
    )
    tag_text = _normalize_text(concat_ws(" \n ", lit(""), tags), keep="\n")
    is_heading = line.rlike(f"{_GENERIC_TITLE_PATTERN}$") & (
        col("paragraph") < TITLE_PARAGRAPHS
    )

    def extract_families(text: Column, pattern: str) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 1)
        return array_distinct(transform(matches, lambda name: family_by_name[name]))

    return struct(
        extract_families(line, f"^ {title}").alias("title"),
        extract_families(tag_text, f"\n{filler} ({any_name}) ").alias("tag"),
        extract_families(
            _strip_negated_grants(), f" {grant}{filler} ({any_name})(?= )"
        ).alias("grant"),
        (is_heading | line.rlike(f"{_GENERIC_TITLE_PATTERN}(?:{version})")).alias(
            "is_title"
        ),
    )


def _extract_ngram_keys(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Explode paragraphs into a hashed ``key`` per unigram and bigram, with ``named`` matches."""
    text = replace(lower(sanitize_text()), *map(lit, SPELLING_REPLACEMENT))
    words = regexp_extract_all("body", lit(f"[{WORD_CHARACTERS}]+"), 0)
    next_word = coalesce(get("words", col("at") + 1), lit(""))
    keys = stack(lit(2), xxhash64("word"), xxhash64("word", next_word))
    paragraph_cols = ["doc_id", "paragraph", "version", "named"]
    paragraphs = posexplode(split(text, PARAGRAPH_BREAK))
    return (
        docs.select("doc_id", paragraphs.alias("paragraph", "body"))
        .withColumns({"version": xxhash64("body"), "words": words})
        .withColumn("named", _match_family_names(model))
        .select(*paragraph_cols, "words", posexplode("words").alias("at", "word"))
        .select(*paragraph_cols, keys.alias("key"))
    )


def _max_clause_coverage(model: LicenseModel) -> Column:
    """Return the paragraph's highest bigram coverage of any clause of its predicted family."""
    ngram_ids = {ngram: index for index, ngram in enumerate(model.ngrams)}

    def get_bigram_ids(clause: str) -> list[int]:
        return sorted(ngram_ids[ngram] for ngram in ngrams_of(clause) if " " in ngram)

    bigrams = [
        list(map(get_bigram_ids, model.clauses.get(family, ())))
        for family in model.families
    ]
    coverages = transform(
        element_at(
            _typed_literal(bigrams, "array<array<array<int>>>"), col("likeliest")
        ),
        lambda clause: try_divide(
            size(array_intersect(clause, "features")), size(clause)
        ),
    )
    return zeroifnull(array_max(coverages))


def _predict_families(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float,
    min_clause_coverage: float,
) -> DataFrame:
    features = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(
            _typed_literal(
                [ngram.split() for ngram in model.ngrams], "array<array<string>>"
            )
        )
    )
    # xxhash64 skips nulls, so a unigram's missing second word does not affect the join key.
    features = features.select(
        "pos", xxhash64(get("col", 0), get("col", 1)).alias("key")
    )
    weights = _typed_literal(model.weights.tolist(), "array<array<double>>")
    logits = aggregate(
        "features",
        _typed_literal(model.biases.tolist(), "array<double>"),
        lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
    )
    sum_exp = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - col("top"))
    )

    def matches_family(template_type: str) -> Column:
        return array_contains(col("named")[template_type], col("family"))

    template = (
        when(matches_family("title"), "title")
        .when(_max_clause_coverage(model) >= min_clause_coverage, "clause")
        .when(matches_family("tag"), "tag")
        .when(matches_family("grant"), "grant")
    )
    has_no_name_match = size(concat("named.title", "named.tag", "named.grant")) == 0
    return (
        _extract_ngram_keys(docs, model)
        .join(broadcast(features), "key")
        .groupBy("doc_id", "paragraph", "version", "named")
        .agg(sort_array(collect_set("pos")).alias("features"))
        .withColumn("logits", logits)
        .withColumn("top", array_max("logits"))
        .withColumn("likeliest", array_position("logits", col("top")).cast("int"))
        .withColumn("family", element_at(lit(model.families), col("likeliest")))
        .select(
            "doc_id",
            "paragraph",
            projection_barrier(
                family=col("family"), probability=1 / sum_exp, template=template
            ),
            (col("named.is_title") & has_no_name_match).alias("is_foreign_title"),
        )
        .withColumn(
            "confirmed",
            (col("probability") >= min_probability) & col("template").isNotNull(),
        )
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel | None = None,
    min_probability: float = 0.5,
    min_clause_coverage: float = 0.85,
) -> DataFrame:
    """Return the paragraphs whose predicted class is a license family rather than ``unknown``.

    Each row has the ``doc_id``, the ``paragraph`` index, the ``family`` and its ``probability``,
    and the strongest matching ``template`` type for that family, if any. A clause matches if the
    paragraph contains at least ``min_clause_coverage`` of its bigrams. A paragraph is ``confirmed``
    if it matches a template and reaches ``min_probability``. Ties go to the first class.

    Null and empty texts produce no rows, and long texts are not truncated. Duplicate rows are
    reported once. Distinct texts that share a ``doc_id``, which may be null, are each reported
    under that ID. Other input columns are ignored, regardless of their names.
    """
    paragraphs = _predict_families(
        docs, model or default_model(), min_probability, min_clause_coverage
    )
    return paragraphs.filter(col("family") != UNKNOWN).drop("is_foreign_title")


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    min_probability: float = 0.5,
    min_clause_coverage: float = 0.85,
) -> DataFrame:
    """Aggregate ``classify_paragraphs`` results by ``doc_id``, returning one row per input row.

    ``licenses`` is the sorted list of confirmed families, and ``n_unconfirmed`` counts the other
    predictions. A confirmed paragraph's evidence is the product of its probability, its template
    weight and a position bonus that decays over the first paragraphs. ``license`` is the family
    with the highest total ``evidence``, with ties broken by name. ``paragraph``, ``probability``
    and ``template`` describe its first notice. ``proprietary`` is selected only if nothing else is
    confirmed. A document is ``unknown`` if it has no evidence or an unrecognized license title
    outranks it. Rows with the same ``doc_id`` get the same results.
    """
    confirmed = col("confirmed")
    is_unknown_title = col("is_foreign_title")
    template_weight = _typed_literal(EVIDENCE_WEIGHTS, "map<string, double>")[
        col("template")
    ]
    evidence = when(confirmed, col("probability") * template_weight)
    evidence = evidence.when(is_unknown_title, FOREIGN_TITLE_STRENGTH)
    notice = when(confirmed, struct("paragraph", "probability", "template"))
    position_bonus = 1 + OPENING_BONUS / (1 + (col("paragraph") / 8) ** 4)
    by_family = (
        _predict_families(
            docs, model or default_model(), min_probability, min_clause_coverage
        )
        .filter((col("family") != UNKNOWN) | is_unknown_title)
        .groupBy("doc_id", when(confirmed, col("family")).alias("license"))
        .agg(
            F.sum((evidence * position_bonus).cast("decimal(20, 6)"))
            .cast("double")
            .alias("evidence"),
            F.min(notice).alias("first"),
            count_if(~confirmed & (col("family") != UNKNOWN)).alias("n_unconfirmed"),
        )
    )
    sort_key = struct(
        col("license").eqNullSafe(PROPRIETARY), -col("evidence"), "license"
    )
    best = min_by(
        struct("license", "evidence", "first"), when(col("evidence") > 0, sort_key)
    )
    by_doc = by_family.groupBy("doc_id").agg(
        best.alias("best"),
        sort_array(collect_set("license")).alias("licenses"),
        F.sum("n_unconfirmed").alias("n_unconfirmed"),
    )
    return join_to_documents(docs, by_doc).select(
        "doc_id",
        coalesce("best.license", lit(UNKNOWN)).alias("license"),
        coalesce("licenses", array()).alias("licenses"),
        zeroifnull("best.evidence").alias("evidence"),
        "best.first.*",
        zeroifnull("n_unconfirmed").alias("n_unconfirmed"),
    )
