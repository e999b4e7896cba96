"""Market basket analysis of purchases, shelf views and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.operators import rules
from tabulant.operators.baskets import ITEMS, baskets_from_column, baskets_from_rows
from tabulant.operators.itemsets import nullify_rare_items, mine_itemsets
from tabulant.operators.joins import salted_join
from tabulant.plans.baskets import run_association_rules
from tabulant.queries.datasets import results_store
from tabulant.sources.tables import read_table

SUPPORT_PERCENTS = (1, 2, 5, 10)
BRAND_SUPPORT = 0.02
BRAND_CONFIDENCE = 0.1


def association_rules_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Mine association rules from comma-separated purchases and save a summary.

    Returns one row per rule with at least 5% support and 30% confidence. A lift above 1 means
    that the items are bought together more often than expected by chance.
    """
    purchases = read_table(spark, data_dir, "baskets")
    return run_association_rules(
        purchases, results_store(spark, folder), "item_text"
    ).table


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the purchase itemsets with at least 5% support, ranked by frequency.

    Returns one row per itemset, of any size. Association rules are derived from these itemsets.
    """
    return mine_itemsets(_read_purchase_baskets(spark, data_dir)).ranked()


def itemset_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets and rules at each minimum support, to help tune the threshold.

    Returns one row per threshold and itemset size.
    """
    return rules.sweep_support(
        _read_purchase_baskets(spark, data_dir), SUPPORT_PERCENTS
    )


def rules_from_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between the shelves that shoppers viewed.

    Returns one row per rule. The input is already an array column; shelf names are not normalized.
    """
    visits = baskets_from_column(read_table(spark, data_dir, "baskets"), "viewed")
    return rules.format_rules(_mine_rules(visits))


def rules_from_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between brands that are ordered together.

    Returns one row per rule. Line items are first grouped into one basket of brands per order.
    """
    parts = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS l_partkey", "p_brand"
    )
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey"
    )
    joined_df = salted_join(line_items, parts.dropna(), "l_partkey", "inner")
    pruned_df = nullify_rare_items(joined_df, "l_orderkey", "p_brand", BRAND_SUPPORT)
    baskets = baskets_from_rows(pruned_df, "l_orderkey", "p_brand")
    return rules.format_rules(
        rules.derive_rules(mine_itemsets(baskets, BRAND_SUPPORT), BRAND_CONFIDENCE)
    )


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with the items recommended by the mined rules.

    Items already in the basket are excluded, and recommendations do not trigger further rules.
    """
    purchases = _read_purchase_baskets(spark, data_dir).select("basket_id", ITEMS)
    return rules.suggest_items(purchases, _mine_rules(purchases))


def rule_strength_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly metrics for the rules mined from the full history, to show trends.

    Returns one row per rule and year, including years in which the rule has zero support.
    """
    purchases = _read_purchase_baskets(spark, data_dir)
    return rules.format_rules(
        rules.rule_metrics_by_year(purchases, _mine_rules(purchases), "bought_at")
    )


def _read_purchase_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_from_column(read_table(spark, data_dir, "baskets"), "item_text")


def _mine_rules(baskets: DataFrame) -> DataFrame:
    return rules.derive_rules(mine_itemsets(baskets))
