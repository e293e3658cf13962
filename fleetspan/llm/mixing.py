"""Mix sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. If a node
cannot supply its share, the shortfall is redistributed to its siblings first, and any remainder to
its parent's siblings. Each leaf then samples its documents in seeded order, epoch by epoch, until
its budget is reached.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetspan.functions.frames import all_rows, preceding_rows_frame
from fleetspan.llm.joins import salted_join
from fleetspan.llm.vocabularies import count_tokens
from fleetspan.runtime import materialize, target_task_count

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """Configuration for a training data mix.

    Attributes:
        weights: each node's weight relative to its siblings, keyed by path: ``web``, ``web/en`` or
            ``web/en/blogs``. ``*/en`` and ``*/*/blogs`` match under any parent. Unlisted nodes
            default to 1, and a weight of 0 excludes a node.
        domains: mapping from source to domain. Unlisted sources use ``default_domain``.
        tokens: the total token budget. If None, the budget is ``share`` of the corpus's tokens.
        max_epochs: the maximum number of times a document can be sampled.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = (*self.weights.values(), self.tokens or 0, self.share)
        if self.max_epochs < 1 or not all(0 <= amount < math.inf for amount in amounts):
            raise ValueError(
                "a mixture needs an epoch, and finite, non-negative amounts"
            )


def _lookup(mapping: Mapping, key: Column) -> Column:
    return create_map(*map(lit, chain(*mapping.items())))[key] if mapping else lit(None)


def _level_weight(mixture: Mixture, depth: int) -> Column:
    paths = (
        concat_ws("/", *LEVELS[:depth]),
        concat(lit("*/" * (depth - 1)), LEVELS[depth - 1]),
    )
    return coalesce(*(_lookup(mixture.weights, path) for path in paths), lit(1.0))


def _leaf_columns(mixture: Mixture) -> list[Column]:
    lang, source = (
        coalesce(col(name).cast("string"), lit(UNKNOWN)) for name in LEVELS[1:]
    )
    domain = coalesce(_lookup(mixture.domains, source), lit(mixture.default_domain))
    return [column.alias(name) for column, name in zip((domain, lang, source), LEVELS)]


def _allocate_child_budgets(
    children: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children, in whole tokens capped at ``capacity``.

    Uses weighted water-filling. With children sorted by capacity per unit weight, assuming that a
    prefix of them is saturated gives a candidate fill level for the rest, and the true level is the
    maximum candidate. Budgets are rounded with the largest remainder method.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    saturation_window = sibling_window.orderBy(
        col("capacity") / col("weight"), child_col
    )
    remaining_budget = col("budget") - zeroifnull(
        F.sum("capacity").over(preceding_rows_frame(saturation_window))
    )
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(desc(col("capacity") / col("weight")), desc(child_col))
    )
    exact_budget = least(
        "capacity", col("weight") * F.max("level").over(sibling_window)
    )

    remainder_window = sibling_window.orderBy(col("whole") - col("exact"), child_col)
    leftover_tokens = col("budget") - F.sum("whole").over(all_rows(remainder_window))
    rounded_budget = col("whole") + (
        row_number().over(remainder_window) <= leftover_tokens
    ).cast("long")
    return (
        children.withColumn("level", remaining_budget / remaining_weight)
        .withColumn("exact", exact_budget)
        .withColumn("whole", floor("exact"))
        .select(
            *parent_cols,
            child_col,
            "supply",
            least("capacity", rounded_budget).alias("budget"),
        )
    )


def allocate_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate a token ``budget`` to each leaf.

    ``leaves`` must be materialized and have ``domain``, ``lang``, ``source`` and ``supply``.
    Budgets sum to the mixture's total, capped at what the leaves can supply in ``max_epochs``.
    Rounding ties are broken by name. Excluded and empty leaves are omitted.
    """
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    weights = [_level_weight(mixture, depth + 1) for depth in range(len(LEVELS))]
    eligible_leaves = leaves.filter(least("supply", *weights) > 0)

    budgets = None
    for depth, (child_col, weight) in enumerate(zip(LEVELS, weights)):
        parent_cols = list(LEVELS[:depth])
        nodes = eligible_leaves.groupBy(*parent_cols, child_col).agg(
            F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumns(
            {"weight": weight, "capacity": nodes.supply * mixture.max_epochs}
        )
        if budgets is None:
            nodes = nodes.withColumn("budget", lit(total_budget))
        else:
            nodes = nodes.join(budgets.drop("supply"), parent_cols)
        budgets = _allocate_child_budgets(nodes, parent_cols, child_col)
    return budgets


def _with_token_offsets(df: DataFrame) -> DataFrame:
    """Add ``before``, the total tokens of the leaf's preceding documents, sorted by ``order``.

    ``order`` is a uniform hash, so equal-width ranges spread the largest leaf evenly over all tasks.
    """
    num_ranges = target_task_count(df.sparkSession)
    bucketed = df.withColumn("range", floor(col("order") / 2.0**64 * num_ranges))
    keys = [*LEVELS, "range"]

    def sum_preceding_tokens(window) -> Column:
        return zeroifnull(F.sum("n_tokens").over(preceding_rows_frame(window)))

    offsets = (
        bucketed.groupBy(keys)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            *keys,
            sum_preceding_tokens(Window.partitionBy(*LEVELS).orderBy("range")).alias(
                "offset"
            ),
        )
    )
    local_offset = sum_preceding_tokens(
        Window.partitionBy(keys).orderBy("order", "doc_id")
    )
    return bucketed.join(offsets, keys).withColumn(
        "before", col("offset") + local_offset
    )


def plan_mix(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return each document's leaf, ``n_tokens``, leaf ``budget`` and number of ``draws``.

    Each leaf's documents form a stream that is reshuffled deterministically every epoch. The sample
    is the shortest prefix of that stream that reaches the budget, so a leaf overshoots by less than
    one document, and increasing the budget only adds draws. ``token_count`` gives each row's token
    count and defaults to counting with the byte-level vocabulary.

    A null language or source becomes ``unknown``. Documents with no tokens, such as those with null
    text, are never sampled. Within a leaf, rows that share an id (including null) are counted and
    sampled together. Long documents are never truncated. Other columns are ignored, regardless of
    name.
    """
    token_count = (
        count_tokens(docs.sparkSession) if token_count is None else token_count
    )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            *_leaf_columns(mixture),
            token_count.cast("long").alias("n_tokens"),
        )
        .groupBy("doc_id", *LEVELS)
        .agg(F.sum(greatest("n_tokens", lit(0))).alias("n_tokens"))
    )
    leaves = materialize(
        doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply"))
    )
    budgets = leaves.join(
        allocate_budgets(leaves, mixture), [*LEVELS, "supply"], "left"
    )
    tokens_per_epoch = greatest("supply", lit(1))
    leaf_epochs = materialize(
        budgets.fillna(0, ["budget"])
        .withColumn(
            "full_epochs", call_function("div", col("budget"), tokens_per_epoch)
        )
        .withColumn("remainder", col("budget") % tokens_per_epoch)
    )
    docs_with_order = salted_join(
        doc_sizes, leaf_epochs, LEVELS, salt_by="doc_id"
    ).withColumn(
        "order", xxhash64(lit(mixture.seed).cast("long"), "full_epochs", "doc_id")
    )
    draws = col("full_epochs") + (col("before") < col("remainder")).cast("long")
    return _with_token_offsets(docs_with_order).select(
        "doc_id",
        *LEVELS,
        "n_tokens",
        "budget",
        when(col("n_tokens") > 0, draws).otherwise(0).alias("draws"),
    )


def explode_draws(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per draw, with a zero-based ``epoch``."""
    epochs = explode(sequence(lit(0).cast("long"), col("draws") - 1))
    return plan.filter(col("draws") > 0).withColumn("epoch", epochs).drop("draws")


def sample_mix(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated once per draw in ``plan_mix``."""
    plan = plan_mix(docs, mixture, token_count).select(
        struct("doc_id", *LEVELS).alias("key"), "draws"
    )
    keyed_docs = docs.select(
        struct("doc_id", *_leaf_columns(mixture)).alias("key"), struct("*").alias("row")
    )
    return explode_draws(keyed_docs.join(plan, "key")).select("row.*")
