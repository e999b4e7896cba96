"""The association rules job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tabulant.operators.baskets import ITEMS, baskets_from_column
from tabulant.operators.itemsets import MIN_SUPPORT, mine_itemsets
from tabulant.operators.rules import MIN_CONFIDENCE, format_rules, derive_rules
from tabulant.plans.outcome import JobResult, Stopwatch, save_job_result
from tabulant.sources.results import ResultStore
from tabulant.workspace import materialize

SUMMARY_TOP = 10


def run_association_rules(
    df: DataFrame,
    store: ResultStore,
    source: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    separator: str = ",",
) -> JobResult:
    """Mine association rules from ``source``, a column of delimited text or of arrays.

    The result table contains all rules. The summary contains the thresholds and counts, the most
    frequent itemsets and the top rules by lift.
    """
    stopwatch = Stopwatch()
    itemsets = mine_itemsets(baskets_from_column(df, source, separator), min_support)
    rules_df = materialize(derive_rules(itemsets, min_confidence))
    top_itemsets = itemsets.table.orderBy(desc("freq"), ITEMS).take(SUMMARY_TOP)
    top_rules = rules_df.orderBy(desc("lift"), "antecedent", "consequent").take(
        SUMMARY_TOP
    )
    summary = {
        "column": source,
        "min_support": min_support,
        "min_confidence": min_confidence,
        "num_transactions": itemsets.num_baskets,
        "num_itemsets": itemsets.table.count(),
        "num_rules": rules_df.count(),
        "top_itemsets": [row.asDict() for row in top_itemsets],
        "top_rules": [row.asDict() for row in top_rules],
    }
    return save_job_result(
        store, "association_rules", format_rules(rules_df), summary, stopwatch
    )
