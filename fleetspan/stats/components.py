"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, so long chains are no worse than dense
clusters, and no step pulls a whole component or neighbourhood into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from fleetspan.functions.rows import explode_records
from fleetspan.runtime import materialize
from fleetspan.stats.groups import with_group_aggregates


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``vertex`` with its ``component``, identified by the component's minimum vertex.

    Edges connect columns ``a`` and ``b``. Self-loops are ignored, so a vertex appears only if it
    has an edge to another vertex. ``edges_df`` is read twice, so it should be cheap to compute.
    """
    current_edges_df = edges_df.filter(col("a") != col("b"))
    while True:
        current_edges_df = materialize(_small_star(_large_star(current_edges_df)))
        vertices_df = _aggregate_neighbours(current_edges_df)
        # Converged to star graphs once every vertex with a smaller neighbour has degree 1.
        if vertices_df.filter(
            (col("component") < col("vertex")) & (col("degree") > 1)
        ).isEmpty():
            return vertices_df.drop("degree")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        explode_records({"a": col(a), "b": col(b)} for a, b in (("a", "b"), ("b", "a")))
    )


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    return (
        _symmetrize_edges(edges_df)
        .groupBy(col("a").alias("vertex"))
        .agg(F.min(least("a", "b")).alias("component"), count("*").alias("degree"))
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of vertex ``a`` and all its neighbours ``b``."""
    min_vertex_agg = (F.min, least("a", "b"))
    return with_group_aggregates(
        edges_df, ["a"], split_by="b", salts_per_task=1, least=min_vertex_agg
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to its neighbourhood minimum, leaving ``a > b``."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        col("b") > col("a")
    )
    return larger_neighbours_df.select("b", "least").toDF("a", "b").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    source_vertex = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    return (
        _with_min_neighbour(edges_df)
        .select(source_vertex, "least")
        .toDF("a", "b")
        .distinct()
    )
