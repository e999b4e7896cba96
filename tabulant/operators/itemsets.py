"""Mine frequent itemsets of any size with exact support counts.

MLlib's FP-Growth partitions its work by frequent item. A typical threshold leaves a few dozen
frequent items, so data from all baskets is shuffled to a few dozen tasks. For small candidate sets,
this module instead counts candidates within each partition and shuffles only the counts (Agrawal
and Shafer's Count Distribution algorithm). It falls back to FP-Growth when there are too many
candidates to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, combinations, groupby, islice

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    count,
    desc,
    explode,
    size,
    sort_array,
    when,
)

from tabulant.functions.columns import column
from tabulant.kernels import supports
from tabulant.operators.baskets import ITEMS
from tabulant.operators.joins import lookup_join
from tabulant.operators.ranking import number_rows
from tabulant.sources.tables import create_local_df
from tabulant.workspace import materialize, persisted

MIN_SUPPORT = 0.05

# Maximum total number of candidates to broadcast across all passes.
MAX_CANDIDATES = 250_000
# A pass also counts larger itemsets speculatively, up to this many candidates in total.
_CANDIDATES_PER_PASS = 5_000

Itemset = tuple[int, ...]


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets. Each ``table`` row has sorted ``items`` and a support count, ``freq``."""

    table: DataFrame
    num_baskets: int

    def ranked(self) -> DataFrame:
        """Return comma-separated itemsets with ``size``, ``support`` and ``rank`` by frequency."""
        summary_df = self.table.select(
            array_join(ITEMS, ",").alias(ITEMS),
            size(ITEMS).alias("size"),
            "freq",
            (col("freq") / max(self.num_baskets, 1)).alias("support"),
        )
        ranked_df = number_rows(
            summary_df, [desc("freq"), asc(ITEMS), asc("size")], "rank"
        )
        return ranked_df.withColumn("rank", col("rank").cast("int"))


def min_support_count(min_support: float, num_baskets: int) -> int:
    """Convert ``min_support`` to a basket count without floating-point error (7% of 100 is 7)."""
    if not 0 < min_support <= 1:
        raise ValueError(
            f"Minimum support must be above 0 and at most 1, not {min_support}"
        )
    return max(1, math.ceil(Fraction(str(min_support)) * num_baskets))


def nullify_rare_items(
    lines: DataFrame, basket_col: str, item_col: str, min_support: float
) -> DataFrame:
    """Deduplicate (basket, item) pairs and replace items below ``min_support`` with null.

    Rare items cannot be part of a frequent itemset, and using null preserves the basket count.
    Mining results are unchanged, while basket size is bounded by the number of frequent items.
    """
    basket = column(basket_col)
    item = column(item_col)
    pairs_df = materialize(
        lines.filter(basket.isNotNull()).select(basket, item).distinct()
    )
    min_count = min_support_count(
        min_support, pairs_df.select(basket).distinct().count()
    )
    frequent_df = (
        pairs_df.groupBy(item)
        .agg(count("*").alias("_freq"))
        .filter(col("_freq") >= min_count)
    )
    frequent_item = when(col("_freq").isNotNull(), item).alias(item_col)
    return lookup_join(pairs_df, materialize(frequent_df), item_col).select(
        basket, frequent_item
    )


def mine_itemsets(baskets_df: DataFrame, min_support: float = MIN_SUPPORT) -> Itemsets:
    """Find all itemsets with a support of at least ``min_support``."""
    with persisted(baskets_df.select(ITEMS)) as cached_df:
        num_baskets = cached_df.count()
        min_count = min_support_count(min_support, num_baskets)
        itemsets_df = _mine_apriori(cached_df, min_count)
        if itemsets_df is None:
            # Subtract 0.5 so that MLlib rounds the threshold up to exactly min_count.
            fp_growth = FPGrowth(
                itemsCol=ITEMS, minSupport=(min_count - 0.5) / num_baskets
            )
            unsorted_df = fp_growth.fit(cached_df).freqItemsets
            itemsets_df = materialize(unsorted_df.withColumn(ITEMS, sort_array(ITEMS)))
    return Itemsets(itemsets_df, num_baskets)


def _mine_apriori(baskets_df: DataFrame, min_count: int) -> DataFrame | None:
    """Mine frequent itemsets level by level, or return None once there are too many candidates."""
    max_items = math.isqrt(2 * MAX_CANDIDATES)
    items_df = (
        baskets_df.select(explode(ITEMS))
        .groupBy("col")
        .count()
        .filter(col("count") >= min_count)
    )
    item_counts = sorted(items_df.take(max_items + 1))
    if len(item_counts) > max_items:
        return None
    vocabulary = [item for item, _ in item_counts]
    frequent = {(idx,): freq for idx, (_, freq) in enumerate(item_counts)}
    prev_frequent = list(frequent)
    budget = MAX_CANDIDATES
    while next_level := list(islice(_generate_candidates(prev_frequent), budget + 1)):
        if len(next_level) > budget:
            return None
        levels = _expand_candidate_levels(next_level, min(budget, _CANDIDATES_PER_PASS))
        candidates = list(chain.from_iterable(levels))
        count_fn = partial(
            supports.count, vocabulary, [np.array(level, np.int32) for level in levels]
        )
        counts_df = (
            baskets_df.mapInArrow(count_fn, supports.SCHEMA)
            .groupBy("candidate")
            .sum("freq")
        )
        for idx, freq in counts_df.filter(col("sum(freq)") >= min_count).collect():
            frequent[candidates[idx]] = freq
        prev_frequent = [itemset for itemset in levels[-1] if itemset in frequent]
        budget -= len(candidates)
    rows = [
        ([vocabulary[i] for i in itemset], freq) for itemset, freq in frequent.items()
    ]
    return create_local_df(
        baskets_df.sparkSession, rows, f"{ITEMS} array<string>, freq bigint"
    )


def _expand_candidate_levels(level: list[Itemset], budget: int) -> list[list[Itemset]]:
    """Return ``level`` and later levels within ``budget``, assuming all candidates are frequent."""
    levels = [level]
    remaining = max(budget - len(level), 0)
    while (
        0
        < len(
            next_level := list(islice(_generate_candidates(levels[-1]), remaining + 1))
        )
        <= remaining
    ):
        levels.append(next_level)
        remaining -= len(next_level)
    return levels


def _generate_candidates(itemsets: Sequence[Itemset]) -> Iterator[Itemset]:
    """Yield, in order, the (k+1)-itemsets whose k-subsets are all in the sorted ``itemsets``."""
    known_itemsets = set(itemsets)
    for prefix, group in groupby(itemsets, key=lambda itemset: itemset[:-1]):
        for suffix in combinations([itemset[-1] for itemset in group], 2):
            candidate = prefix + suffix
            if all(
                subset in known_itemsets
                for subset in combinations(candidate, len(candidate) - 1)
            ):
                yield candidate
