"""Split benchmark items or queries into blocks small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, octet_length

from fleetspan.llm.batches import sanitize_text
from fleetspan.runtime import materialize
from fleetspan.stats.running import with_running_total

_ROW_OVERHEAD = 64


def split_into_blocks(items_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the ``item_id`` and ``text`` rows and split them into one or more blocks.

    Rows with the same id stay together, so a block can exceed ``block_bytes`` by at most one item.
    """
    sanitized_df = items_df.select("item_id", sanitize_text().alias("text"))
    row_bytes = octet_length("text") + _ROW_OVERHEAD
    if (sanitized_df.agg(F.sum(row_bytes)).first()[0] or 0) <= block_bytes:
        return [sanitized_df.distinct()]
    keyed_df = materialize(
        sanitized_df.distinct().withColumn("order", F.hash("item_id"))
    )
    assigned_df = materialize(
        with_running_total(keyed_df, "end", "order", row_bytes).withColumn(
            "block", ceil(col("end") / block_bytes)
        )
    )
    block_ids = sorted(assigned_df.select("block").distinct().collect())
    return [
        assigned_df.filter(col("block") == block_id).select(sanitized_df.columns)
        for (block_id,) in block_ids
    ]
