"""Assemble numeric and text columns into feature arrays of doubles, and scale them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, when, zeroifnull
from pyspark.sql.types import BooleanType, NumericType, StringType

from tabulant.functions.columns import (
    column,
    numeric_columns,
    quoted,
    require_columns,
    text_columns,
)
from tabulant.functions.numbers import balanced_sql, double_sql, sample_std
from tabulant.functions.parsing import parse
from tabulant.operators.text_index import TextIndex, fit_text_index

FEATURES = "features"
LABEL = "_label"
PREDICTION = "prediction"
DEFAULT_FEATURE_COUNT = 3


@dataclass(frozen=True)
class FeatureSet:
    """Feature ``names`` in vector order, with the index used to encode text features."""

    names: tuple[str, ...]
    index: TextIndex | None = None

    @property
    def category_counts(self) -> dict[str, int]:
        """The cardinality of each text feature."""
        vocabularies = self.index.vocabularies if self.index else {}
        return {
            name: vocabulary.num_values for name, vocabulary in vocabularies.items()
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features``, set to null if any value is null, NaN, infinite or an unseen category."""
        is_complete, features = self._expressions()
        encoded = self._with_codes(df).withColumn(FEATURES, when(is_complete, features))
        return encoded.drop(*self._codes.values())

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Filter to complete rows and add ``features``. Null checks are pushed down to the scan."""
        is_complete, features = self._expressions()
        encoded = (
            self._with_codes(df).filter(is_complete).withColumn(FEATURES, features)
        )
        return encoded.drop(*self._codes.values())

    @property
    def _codes(self) -> dict[str, str]:
        return {name: f"_code_{i}" for i, name in enumerate(self.category_counts)}

    def _with_codes(self, df: DataFrame) -> DataFrame:
        for name, code_col in self._codes.items():
            df = self.index.encode(df, name, code_col)
        return df

    def _expressions(self) -> tuple[Column, Column]:
        """Return the completeness predicate and feature array for the output of ``_with_codes``."""
        values = [
            f"double({quoted(self._codes.get(name, name))})" for name in self.names
        ]
        is_complete = balanced_sql(
            "AND", [f"abs({value}) < double('inf')" for value in values]
        )
        return expr(is_complete), expr(f"array({', '.join(values)})")


class AssembledFeatures(NamedTuple):
    """Model input rows, their feature names, and the number of dropped rows."""

    rows: DataFrame
    feature_names: tuple[str, ...]
    dropped_rows: int


@dataclass(frozen=True)
class FeatureScale:
    """The row count and each feature's sample standard deviation (0 if undefined)."""

    count: int
    deviations: tuple[float, ...]

    def scaled(self) -> Column:
        """Scale ``features`` to unit variance without centering; constant features become 0."""
        elements = (
            f"{FEATURES}[{i}] / {double_sql(stddev)}" if stddev else "0D"
            for i, stddev in enumerate(self.deviations)
        )
        return expr(f"array({', '.join(elements)})")

    def scale(self, values: Sequence[float]) -> list[float]:
        """Apply the same scaling as ``scaled`` to a single point."""
        return [
            v / d if d else 0.0 for v, d in zip(values, self.deviations, strict=True)
        ]


def select_features(
    df: DataFrame, features: Sequence[str] | None = None, label: str | None = None
) -> list[str]:
    """Validate ``features``, defaulting to the first numeric columns other than the label."""
    if features is None:
        features = [name for name in numeric_columns(df) if name != label][
            :DEFAULT_FEATURE_COUNT
        ]
    names = require_columns(df, features)
    if not names:
        raise ValueError("Choose at least one feature")
    if label in names:
        raise ValueError(f"The label {label} can't also be a feature")
    supported_types = (NumericType, BooleanType, StringType)
    if unsupported_cols := [
        name
        for name in names
        if not isinstance(df.schema[name].dataType, supported_types)
    ]:
        raise ValueError(
            f"Features must be numbers, booleans or text: {', '.join(unsupported_cols)}"
        )
    return names


def fit_features(
    df: DataFrame, features: Sequence[str] | None = None, label: str | None = None
) -> FeatureSet:
    """Run ``select_features`` and fit an index for the text features on all rows of ``df``."""
    names = select_features(df, features, label)
    text_cols = [name for name in text_columns(df) if name in names]
    return FeatureSet(
        tuple(names), fit_text_index(df, text_cols) if text_cols else None
    )


def assemble(
    df: DataFrame, features: Sequence[str], on_invalid: str = "skip"
) -> AssembledFeatures:
    """Add ``features``, dropping incomplete rows or raising on them if ``on_invalid="error"``."""
    if on_invalid not in ("skip", "error"):
        raise ValueError(f"on_invalid must be skip or error, not {on_invalid!r}")
    feature_set = fit_features(df, features)
    num_dropped = feature_set.encode(df).filter(col(FEATURES).isNull()).count()
    if num_dropped and on_invalid == "error":
        raise ValueError(f"{num_dropped} rows have a null, NaN or infinite feature")
    return AssembledFeatures(
        feature_set.complete_rows(df), feature_set.names, num_dropped
    )


def compute_feature_scale(df: DataFrame, num_features: int) -> FeatureScale:
    """Compute the ``FeatureScale`` of complete rows in a single pass."""
    elements = df.select(posexplode(FEATURES)).groupBy("pos")
    stats = sorted(
        elements.agg(F.count("*"), zeroifnull(sample_std(col("col")))).collect()
    )
    if not stats:
        return FeatureScale(0, (0.0,) * num_features)
    _, counts, stddevs = zip(*stats)
    return FeatureScale(counts[0], stddevs)


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return complete rows with uncentered ``<feature>_scaled`` columns of unit sample variance."""
    complete_df = fit_features(df, features).complete_rows(df)
    scaled = compute_feature_scale(complete_df, len(features)).scaled()
    output_cols = {f"{name}_scaled": scaled[i] for i, name in enumerate(features)}
    return complete_df.withColumns(output_cols).drop(FEATURES)


def cast_to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse text ``columns`` as doubles, so a malformed value invalidates only its own row."""
    text_cols = [name for name in text_columns(df) if name in columns]
    return df.withColumns({name: parse(column(name), "double") for name in text_cols})


def cast_mostly_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``cast_to_numeric`` to text ``columns`` in which most non-null values are numeric.

    The other text columns are unchanged, and models treat them as categorical.
    """
    text_cols = [name for name in text_columns(df) if name in columns]
    if not text_cols:
        return df
    is_mostly_numeric = (
        2 * F.count(parse(column(name), "double")) > F.count(column(name))
        for name in text_cols
    )
    return cast_to_numeric(
        df, list(compress(text_cols, df.agg(*is_mostly_numeric).first()))
    )
