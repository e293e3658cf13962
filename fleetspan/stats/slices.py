"""Range-partition a numeric column into similarly sized *slices* that tasks can sort separately.

The cut points are approximate quantiles. They affect only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetspan.runtime import target_task_count

MAX_CUT_POINTS = 16_384
_CUT_POINTS_PER_TASK = 8


def find_splits(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """Return each column's slice bounds. A value frequent enough to be a cut gets its own slice."""
    num_quantiles = min(
        _CUT_POINTS_PER_TASK * target_task_count(df.sparkSession), MAX_CUT_POINTS
    )
    probabilities = [i / num_quantiles for i in range(1, num_quantiles)]
    return [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *cuts,
                *(math.nextafter(cut, math.inf) for cut in cuts),
            }
        )
        for cuts in df.approxQuantile(list(columns), probabilities, 0.5 / num_quantiles)
    ]


def with_slice_id(df: DataFrame, order: str, splits: list[float]) -> DataFrame:
    """Add ``_slice``, a bucket index that is non-decreasing in the non-null column ``order``."""
    # Adding zero normalizes -0.0 to 0.0. The bucketizer would otherwise order it before 0.0.
    normalized_df = df.withColumn("_order", col(order) + 0.0)
    bucketizer = Bucketizer(
        splits=splits, inputCol="_order", outputCol="_slice", handleInvalid="keep"
    )
    return bucketizer.transform(normalized_df).select(
        *df.columns, col("_slice").cast("int")
    )
