"""Split rows into training and test sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    elt,
    lit,
    md5,
    rand,
    substring,
    when,
)

from tabulant.functions.columns import column, nested_literal, require_columns
from tabulant.workspace import materialize

SPLIT, TRAIN, TEST = "split", "train", "test"
TRAIN_PERCENT = 80
SEED = 42


def split_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``split`` from the MD5 hash of ``<seed>:<key>``; null if any key column is null.

    The assignment is deterministic across runs and engines, regardless of row order or
    partitioning, and duplicate rows can't leak from the training set into the test set.
    """
    key_columns = require_columns(df, [key] if isinstance(key, str) else key)
    parts = [
        part for name in key_columns for part in (lit(":"), column(name).cast("string"))
    ]
    digest = md5(concat(lit(str(seed)), *parts))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    split = elt((bucket < train_percent).cast("int") + 1, lit(TEST), lit(TRAIN))
    return df.withColumn(SPLIT, split)


def split_at_random(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Assign a random ``split`` to each row independently.

    The random values depend on row order, so the result is materialized. Otherwise a recomputed
    partition could move rows to the other split between fitting and evaluation.
    """
    split = when(rand(seed) < train_percent / 100, TRAIN).otherwise(TEST)
    return materialize(df.withColumn(SPLIT, split))


def count_split_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count for each ``split``."""
    return dict(df.groupBy(SPLIT).count().collect())


def with_split_sizes(df: DataFrame) -> DataFrame:
    """Add ``split_rows``, the size of each row's split, without shuffling the rows."""
    sizes = nested_literal(count_split_sizes(df), "map<string, bigint>")
    return df.withColumn("split_rows", sizes[col(SPLIT)])
