"""Most frequent items per group in a stream of baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, asc_nulls_first, col, desc, explode, lit

from tabulant.functions.columns import column
from tabulant.operators.baskets import ITEMS
from tabulant.operators.frequency import TOP_VALUES
from tabulant.operators.ranking import top_per_group
from tabulant.streaming.sinks import accumulate_batches


def maintain_top_items(
    baskets: DataFrame, folder: str, group_column: str, top: int = TOP_VALUES
) -> DataFrame:
    """Update the ``item_counts`` table with new baskets and return the ``top`` items per group.

    Exact counts are kept for all items, since any may rank in the top later. Each batch appends its
    partial counts, so the counts need not fit in memory and earlier batches are not rewritten.
    """
    key = column(group_column)

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(key, "item").agg(F.sum("freq").alias("freq"))

    # Append a null sentinel item to every basket; its frequency is the basket count.
    item = explode(array_append(ITEMS, lit(None).cast("string"))).alias("item")
    occurrences = baskets.select(key, item, lit(1).alias("freq"))
    counts = accumulate_batches(occurrences, folder, "item_counts", sum_counts)
    top_items = top_per_group(
        counts, [group_column], [desc("freq"), asc_nulls_first("item")], top + 1
    )
    support = col("freq") / F.max("freq").over(Window.partitionBy(key))
    return top_items.select(
        key, (col("rank") - 1).alias("rank"), "item", "freq", support.alias("support")
    ).filter(col("item").isNotNull())
