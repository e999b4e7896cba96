"""Tests for each itemset and association rule strategy against brute-force subset counts."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from tabulant.operators import baskets, itemsets, rules
from tests.support import assert_rows

_RNG = random.Random(11)
BASKETS = [
    sorted(set(_RNG.choices("aabbcdeéZ", k=_RNG.randrange(8)))) for _ in range(98)
]
BASKETS += [[], ["rare"]]
YEARS = [*(_RNG.choice([2022, 2023, None]) for _ in range(98)), 2024, 2024]
SUPPORT = 0.07

COUNTS = Counter(
    subset
    for items in BASKETS
    for size in range(1, 8)
    for subset in combinations(items, size)
)
FREQUENT_ITEMSETS = {subset: freq for subset, freq in COUNTS.items() if freq >= 7}
RULES = [
    (rest, item)
    for subset, freq in FREQUENT_ITEMSETS.items()
    for item in subset
    if (rest := tuple(other for other in subset if other != item))
    and freq / COUNTS[rest] >= 0.3
]


@pytest.fixture
def bought(table):
    rows = [(items, year and date(year, 1, 1)) for items, year in zip(BASKETS, YEARS)]
    return table("items array<string>, day date", rows).coalesce(3)


@pytest.fixture
def known_rules(table):
    return table("antecedent array<string>, consequent string", RULES)


def strength(antecedent, consequent, transactions):
    rule_freq, lhs_freq, rhs_freq = (
        sum(set(itemset) <= set(items) for items in transactions)
        for itemset in ([*antecedent, consequent], antecedent, [consequent])
    )
    confidence = rule_freq / lhs_freq if lhs_freq else None
    lift = (
        confidence / (rhs_freq / len(transactions)) if lhs_freq and rhs_freq else None
    )
    return rule_freq, rule_freq / len(transactions), confidence, lift


def test_delimited_items_are_trimmed_but_array_items_are_not(table):
    rows = [(" b, a,,a ,\tc", [" b", "", None, " b"]), ("", []), (None, None)]
    df = table("text string, list array<string>", rows)
    from_text, from_list = (
        baskets.baskets_from_column(df, c).select("items") for c in df.columns
    )
    assert_rows(from_text, [(["\tc", "a", "b"],), ([],)])
    assert_rows(from_list, [(["", " b"],), ([],)])


def test_baskets_keep_all_items_unless_rare_items_are_nullified(table):
    rows = [
        *((1, str(n)) for n in range(5)),
        (2, "0"),
        (2, "0"),
        (3, "x"),
        (3, "x"),
        (None, "x"),
    ]
    items_df = table("id int, item string", [*rows, (4, None)])
    baskets_df = baskets.baskets_from_rows(items_df, "id", "item")
    assert_rows(baskets_df, [(1, list("01234")), (2, ["0"]), (3, ["x"]), (4, [])])
    pruned_df = itemsets.nullify_rare_items(items_df, "id", "item", 0.5)
    expected = [(1, ["0"]), (2, ["0"]), (3, []), (4, [])]
    assert_rows(baskets.baskets_from_rows(pruned_df, "id", "item"), expected)


@pytest.mark.parametrize(
    ("limit", "value"),
    [
        pytest.param("MAX_CANDIDATES", 999, id="one pass"),
        pytest.param("_CANDIDATES_PER_PASS", 1, id="pass per size"),
        pytest.param("MAX_CANDIDATES", 30, id="too many candidates"),
        pytest.param("MAX_CANDIDATES", 2, id="too many items"),
    ],
)
def test_finds_all_frequent_itemsets(bought, monkeypatch, limit, value):
    monkeypatch.setattr(itemsets, limit, value)
    assert 7 in FREQUENT_ITEMSETS.values() and max(map(len, FREQUENT_ITEMSETS)) > 2
    assert_rows(
        itemsets.mine_itemsets(bought, SUPPORT).table, FREQUENT_ITEMSETS.items()
    )


def test_rules_and_metrics_match_brute_force(bought):
    rules_df = rules.derive_rules(itemsets.mine_itemsets(bought, SUPPORT))
    assert_rows(rules_df, [(*rule, *strength(*rule, BASKETS)) for rule in RULES])


@pytest.mark.parametrize("inline_rules", [1_000, 1])
def test_suggestions_preserve_duplicate_baskets(
    bought, known_rules, monkeypatch, inline_rules
):
    monkeypatch.setattr(rules, "MAX_INLINE_RULES", inline_rules)
    expected = [
        (
            items,
            sorted({rhs for lhs, rhs in RULES if set(lhs) <= set(items)} - set(items)),
        )
        for items in BASKETS
    ]
    assert_rows(rules.suggest_items(bought.drop("day"), known_rules), expected)


@pytest.mark.parametrize("inline_rules", [1_000, 1])
def test_computes_metrics_for_every_rule_and_year(
    bought, known_rules, monkeypatch, inline_rules
):
    monkeypatch.setattr(rules, "MAX_INLINE_RULES", inline_rules)
    expected = [
        (
            *rule,
            year,
            *strength(*rule, [b for b, y in zip(BASKETS, YEARS) if y == year]),
        )
        for rule in RULES
        for year in (2022, 2023, 2024)
    ]
    assert_rows(rules.rule_metrics_by_year(bought, known_rules, "day"), expected)


def test_empty_baskets_produce_no_rules_or_suggestions(table):
    empty_baskets_df = table("items array<string>, day date", [([], date(2024, 1, 1))])
    frequent_itemsets = itemsets.mine_itemsets(empty_baskets_df)
    rules_df = rules.derive_rules(frequent_itemsets)
    assert_rows(frequent_itemsets.ranked(), [])
    assert_rows(rules.rule_metrics_by_year(empty_baskets_df, rules_df, "day"), [])
    assert_rows(rules.suggest_items(empty_baskets_df.drop("day"), rules_df), [([], [])])
