"""Recursive DuckDB reference queries for itemsets and association rules of any size."""

from __future__ import annotations

PURCHASES = """
SELECT *, list_sort(list_distinct(
    [trim(piece, ' ') FOR piece IN string_split(item_text, ',') IF trim(piece, ' ') <> '']
)) AS items
FROM baskets WHERE item_text IS NOT NULL
"""
_VISITS = "SELECT list_distinct(viewed) AS items FROM baskets WHERE viewed IS NOT NULL"
_ORDERS = """
SELECT list(DISTINCT p_brand) AS items FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE p_brand IS NOT NULL GROUP BY l_orderkey
"""
_RULES = """
SELECT array_to_string(antecedent, ',') AS antecedent, consequent, freq, support, confidence, lift
FROM rules
"""


def _mining_ctes(
    baskets_sql: str, min_support_pct: int, min_confidence: float = 0.3
) -> str:
    """Build the ``bought``, ``itemsets`` and ``rules`` CTEs.

    Itemsets are extended recursively, one item at a time within each basket.
    """
    return f"""
    WITH RECURSIVE bought AS MATERIALIZED (
        SELECT row_number() OVER () AS id, count(*) OVER () AS n, * FROM ({baskets_sql})
    ),
    members AS MATERIALIZED (SELECT id, n, unnest(items) AS item FROM bought),
    held(id, n, itemset, last_item) AS (
        SELECT id, n, [item], item FROM members
        QUALIFY 100 * count(*) OVER (PARTITION BY item) >= {min_support_pct} * n
        UNION ALL
        SELECT held.id, held.n, list_append(itemset, item), item
        FROM held JOIN members ON held.id = members.id AND item > last_item
        QUALIFY 100 * count(*) OVER (PARTITION BY itemset, item) >= {min_support_pct} * held.n
    ),
    itemsets AS MATERIALIZED (SELECT itemset, n, count(*) AS freq FROM held GROUP BY ALL),
    splits AS (SELECT *, unnest(itemset) AS consequent FROM itemsets),
    rules AS (
        SELECT a.itemset AS antecedent, consequent, s.n, s.freq, s.freq / s.n AS support,
               s.freq / a.freq AS confidence, confidence / (c.freq / s.n) AS lift
        FROM splits s
        JOIN itemsets a ON a.itemset = [item FOR item IN s.itemset IF item <> consequent]
        JOIN itemsets c ON c.itemset = [consequent]
        WHERE s.freq / a.freq >= {min_confidence}::DOUBLE
    )"""


ASSOCIATION_RULES = _mining_ctes(PURCHASES, 5) + _RULES
RULES_FROM_ARRAYS = _mining_ctes(_VISITS, 5) + _RULES
RULES_FROM_ORDER_LINES = _mining_ctes(_ORDERS, 2, 0.1) + _RULES

FREQUENT_ITEMSETS = f"""
{_mining_ctes(PURCHASES, 5)}
SELECT array_to_string(itemset, ',') AS items, len(itemset)::INT AS size, freq, freq / n AS support,
       (row_number() OVER (ORDER BY freq DESC, array_to_string(itemset, ',')))::INT AS rank
FROM itemsets
"""

ITEMSET_SUPPORT_SWEEP = f"""
{_mining_ctes(PURCHASES, 1)},
found AS (
    SELECT len(itemset) AS size, freq, n, false AS is_rule FROM itemsets
    UNION ALL SELECT len(antecedent) + 1, freq, n, true FROM rules
)
SELECT support_percent, size::INT AS size, count(*) FILTER (NOT is_rule) AS itemset_count,
       count(*) FILTER (is_rule) AS rule_count
FROM found JOIN (VALUES (1), (2), (5), (10)) levels(support_percent)
     ON 100 * freq >= support_percent * n
GROUP BY ALL
"""

RULE_SUGGESTIONS = f"""
{_mining_ctes(PURCHASES, 5)}
SELECT basket_id, items, list_sort(list_distinct(list(consequent))) AS suggestions
FROM bought LEFT JOIN rules
     ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY id, basket_id, items
"""

RULE_STRENGTH_BY_YEAR = f"""
{_mining_ctes(PURCHASES, 5)},
tried AS (
    SELECT array_to_string(antecedent, ',') AS antecedent, consequent, year(bought_at)::INT AS year,
           list_has_all(items, rules.antecedent) AS has_start,
           list_contains(items, consequent) AS has_end
    FROM bought, rules WHERE bought_at IS NOT NULL
)
SELECT antecedent, consequent, year, count(*) FILTER (has_start AND has_end) AS freq,
       freq / count(*) AS support, freq / nullif(count(*) FILTER (has_start), 0) AS confidence,
       confidence / nullif(count(*) FILTER (has_end) / count(*), 0) AS lift
FROM tried GROUP BY antecedent, consequent, year
"""
