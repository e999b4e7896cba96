"""Derive association rules from frequent itemsets, apply them, and track their metrics over time.

A rule maps an ``antecedent``, a sorted array of items, to one additional ``consequent`` item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tabulant.functions.columns import column, nested_literal
from tabulant.operators.baskets import ITEMS
from tabulant.operators.itemsets import Itemsets, mine_itemsets
from tabulant.operators.joins import lookup_join
from tabulant.operators.series import with_period
from tabulant.workspace import materialize

MIN_CONFIDENCE = 0.3

# Maximum number of rules to inline as a literal; larger rule sets are applied with a join.
MAX_INLINE_RULES = 1_000


def derive_rules(
    itemsets: Itemsets, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the rules that meet ``min_confidence``.

    Each rule includes its ``freq``, ``support``, ``confidence`` and ``lift``.
    """
    if not 0 <= min_confidence <= 1:
        raise ValueError(
            f"Minimum confidence must be between 0 and 1, not {min_confidence}"
        )
    candidates = itemsets.table.select(
        ITEMS, "freq", explode(ITEMS).alias("consequent")
    ).select(
        array_remove(ITEMS, col("consequent")).alias("antecedent"), "consequent", "freq"
    )
    item_counts = itemsets.table.filter(size(ITEMS) == 1).select(col(ITEMS)[0], "freq")
    return (
        candidates.join(
            itemsets.table.toDF("antecedent", "antecedent_freq"), "antecedent"
        )
        .join(item_counts.toDF("consequent", "consequent_freq"), "consequent")
        .select("antecedent", "consequent", *_rule_metrics(lit(itemsets.num_baskets)))
        .filter(col("confidence") >= min_confidence)
    )


def format_rules(rules: DataFrame) -> DataFrame:
    """Format each rule's antecedent as a comma-separated string."""
    return rules.withColumn("antecedent", array_join("antecedent", ","))


def sweep_support(
    baskets: DataFrame, percents: Sequence[int], min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``itemset_count`` and ``rule_count`` per ``support_percent`` and itemset ``size``.

    Itemsets are mined once at the lowest threshold, whose results cover all higher thresholds.
    """
    itemsets = mine_itemsets(baskets, min(percents) / 100)
    patterns = itemsets.table.selectExpr(
        f"size({ITEMS}) AS size", "freq", "false AS is_rule"
    ).union(
        derive_rules(itemsets, min_confidence).selectExpr(
            "size(antecedent) + 1", "freq", "true"
        )
    )
    percent = col("support_percent")
    thresholds = nested_literal(sorted(set(percents)), "array<int>")
    return (
        patterns.withColumn("support_percent", explode(thresholds))
        .filter(col("freq") * 100 >= percent.cast("bigint") * itemsets.num_baskets)
        .groupBy(percent, "size")
        .agg(
            count_if(~col("is_rule")).alias("itemset_count"),
            count_if("is_rule").alias("rule_count"),
        )
    )


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggestions``: sorted consequents of matching rules, excluding the basket's items."""
    rule_rows = rules.select("antecedent", "consequent").take(MAX_INLINE_RULES + 1)
    if len(rule_rows) <= MAX_INLINE_RULES:
        with_consequents = _apply_rules_inline(baskets, rule_rows)
    else:
        with_consequents = _apply_rules_by_join(baskets, rules)
    suggestions = sort_array(array_except("_reached", ITEMS))
    return with_consequents.withColumn("suggestions", suggestions).drop("_reached")


def rule_metrics_by_year(
    baskets: DataFrame, rules: DataFrame, date_column: str
) -> DataFrame:
    """Compute each rule's metrics for every ``year`` with baskets; division by zero yields null.

    Baskets are pre-aggregated by the items that appear in the rules, which greatly reduces the
    number of rows to join.
    """
    rules = materialize(rules.select("antecedent", "consequent"))
    dated = with_period(baskets, date_column, "yearly").filter("year IS NOT NULL")
    basket_counts = materialize(
        dated.groupBy("year", _items_in_rules(rules).alias(ITEMS)).count()
    )
    itemset_exprs = {
        "freq": sort_array(array_append("antecedent", col("consequent"))),
        "antecedent_freq": col("antecedent"),
        "consequent_freq": array("consequent"),
    }
    rule_itemsets = rules.select(
        "*", posexplode(array(*itemset_exprs.values())).alias("_part", "_set")
    )
    itemset_counts = (
        _join_contained_itemsets(basket_counts, rule_itemsets.select("_set").distinct())
        .groupBy("year", "_set")
        .agg(F.sum("count").alias("_held"))
    )
    year_totals = [
        row.asDict()
        for row in basket_counts.groupBy("year")
        .agg(F.sum("count").alias("n"))
        .collect()
    ]
    count_exprs = (
        zeroifnull(F.max(when(col("_part") == position, col("_held")))).alias(name)
        for position, name in enumerate(itemset_exprs)
    )
    return (
        rule_itemsets.select(
            "*",
            inline(nested_literal(year_totals, "array<struct<year: int, n: bigint>>")),
        )
        .join(itemset_counts, ["year", "_set"], "left")
        .groupBy("antecedent", "consequent", "year", "n")
        .agg(*count_exprs)
        .select("antecedent", "consequent", "year", *_rule_metrics(col("n")))
    )


def _items_in_rules(rules: DataFrame) -> Column:
    """Filter a basket to items that appear in any rule, unless there are too many to inline."""
    rule_items = rules.select(explode(array_append("antecedent", col("consequent"))))
    items = [item for (item,) in rule_items.distinct().take(MAX_INLINE_RULES + 1)]
    if len(items) > MAX_INLINE_RULES:
        return col(ITEMS)
    return F.filter(ITEMS, lambda item: item.isin(items))


def _rule_metrics(num_baskets: Column) -> list[Column]:
    confidence = try_divide("freq", "antecedent_freq")
    return [
        col("freq"),
        try_divide("freq", num_baskets).alias("support"),
        confidence.alias("confidence"),
        try_divide(confidence, try_divide("consequent_freq", num_baskets)).alias(
            "lift"
        ),
    ]


def _contains_itemset(itemset: Column) -> Column:
    return forall(itemset, lambda item: array_contains(ITEMS, item))


def _join_contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each basket to every itemset it contains, using the first ``_set`` item as join key."""
    basket_items = baskets.withColumn("_first", explode(ITEMS))
    keyed_itemsets = itemsets.withColumn("_first", col("_set")[0])
    return lookup_join(basket_items, keyed_itemsets, "_first", "inner").filter(
        _contains_itemset(col("_set"))
    )


def _apply_rules_inline(
    baskets: DataFrame, rules: Sequence[tuple[list[str], str]]
) -> DataFrame:
    """Add matching consequents as ``_reached`` without a shuffle, indexing rules by first item."""
    by_first_item: dict[str, list[dict]] = {}
    for (first, *rest), consequent in rules:
        by_first_item.setdefault(first, []).append(
            {"rest": rest, "consequent": consequent}
        )
    rule_type = "struct<rest: array<string>, consequent: string>"
    index = nested_literal(by_first_item, f"map<string, array<{rule_type}>>")
    candidates = flatten(transform(ITEMS, lambda item: coalesce(index[item], array())))
    matches = F.filter(candidates, lambda rule: _contains_itemset(rule.rest))
    return baskets.withColumn("_reached", matches.consequent)


def _apply_rules_by_join(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add matching consequents as ``_reached`` using a join, for any number of rules.

    Materialized row IDs distinguish duplicate baskets.
    """
    baskets_with_id = materialize(
        baskets.withColumn("_row", monotonically_increasing_id())
    )
    rule_itemsets = rules.selectExpr("antecedent AS _set", "consequent AS _consequent")
    matches = _join_contained_itemsets(
        baskets_with_id.select("_row", ITEMS), rule_itemsets
    )
    consequents = matches.groupBy("_row").agg(
        collect_set("_consequent").alias("_reached")
    )
    return baskets_with_id.join(consequents, "_row", "left").select(
        *map(column, baskets.columns), coalesce("_reached", array()).alias("_reached")
    )
