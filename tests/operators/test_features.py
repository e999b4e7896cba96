"""Tests for string indexing, feature assembly, scaling and train/test splits."""

import pytest
from pyspark.ml.feature import StringIndexer

from tabulant.operators import joins
from tabulant.operators.features import (
    cast_to_numeric,
    assemble,
    select_features,
    standardize,
)
from tabulant.operators.splits import split_at_random, split_by_key, with_split_sizes
from tabulant.operators.text_index import fit_text_index
from tests import brute_force
from tests.support import INF, NAN, assert_rows, collect_rows

SCHEMA = "id int, `x.1` double, `the kind` string, flag boolean"
ROWS = [
    (1, 2.0, "b", True),
    (1, 2.0, "b", True),
    (2, -4.0, "", False),
    (3, NAN, "a", True),
    (4, INF, "a", True),
    (5, None, "a", True),
    (6, 0.0, None, True),
]


def test_text_index_matches_mllib_string_indexer(table):
    df = table(
        "t string, none string", [(text, None) for text in [*"abbcBé ", "", None]]
    )
    labels = StringIndexer(inputCol="t", outputCol="index").fit(df).labels
    codes_df = fit_text_index(df, ["t", "none"]).codes
    assert_rows(codes_df.select("value_index", "value"), enumerate(labels))


@pytest.mark.parametrize("broadcast_rows", [100, 1])
def test_assemble_fits_index_before_dropping_invalid_rows(
    table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    feature_names = ("the kind", "x.1", "flag")
    assembled = assemble(table(SCHEMA, ROWS), feature_names)
    assert (assembled.feature_names, assembled.dropped_rows) == (feature_names, 4)
    expected = [(1, [1.0, 2.0, 1.0]), (1, [1.0, 2.0, 1.0]), (2, [2.0, -4.0, 0.0])]
    assert_rows(assembled.rows.select("id", "features"), expected)


def test_assemble_raises_on_invalid_rows_in_error_mode(table):
    with pytest.raises(ValueError, match="3 rows"):
        assemble(table(SCHEMA, ROWS), ["x.1"], on_invalid="error")


def test_select_features_defaults_to_first_numeric_columns_and_rejects_invalid_input(
    table,
):
    df = table(
        "a int, t string, y double, b float, c decimal(4, 1), d int, day date", []
    )
    assert select_features(df, label="y") == ["a", "b", "c"]
    for features in ([], ["a", "y"], ["absent"], ["day"]):
        with pytest.raises(ValueError):
            select_features(df, features, "y")


def test_standardize_preserves_signs_and_zeroes_constant_columns(table):
    df = table(
        "x double, same double", [(-2.0, 0.1), (0.0, 0.1), (2.0, 0.1), (50.0, NAN)]
    )
    scaled_df = standardize(df, ["x", "same"]).select("x_scaled", "same_scaled")
    assert_rows(scaled_df, [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)])
    assert_rows(standardize(df.limit(1), ["x"]).select("x_scaled"), [(0.0,)])


def test_cast_to_numeric_nullifies_only_unparseable_values(table):
    df = table("`x.1` string, t string", [("1.5", "2"), ("G", "3")])
    assert_rows(cast_to_numeric(df, ["x.1"]), [(1.5, "2"), (None, "3")])


def test_split_by_key_depends_only_on_key(table):
    keys = [*range(-20, 80), 2**63 - 1]
    splits = [
        "train" if is_train else "test" for is_train in brute_force.training_mask(keys)
    ]
    df = table("id bigint", [(key,) for key in [*keys, None]]).repartition(5)
    assert_rows(split_by_key(df, "id"), [*zip(keys, splits), (None, None)])


def test_random_split_is_stable_across_actions(spark):
    split_df = with_split_sizes(split_at_random(spark.range(2_000).repartition(5)))
    rows = collect_rows(split_df)
    train_rows = [row for row in rows if row[1] == "train"]
    assert sorted(row[0] for row in rows) == list(range(2_000))
    assert train_rows[0][2] == len(train_rows) == pytest.approx(1_600, abs=90)
    assert_rows(split_df.filter("id >= 1000"), [row for row in rows if row[0] >= 1_000])
