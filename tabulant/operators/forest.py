"""Random forest regression with MLlib."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tabulant.functions.columns import nested_literal
from tabulant.operators.features import FEATURES, LABEL, PREDICTION, FeatureSet
from tabulant.operators.splits import SEED

_VECTOR = "_vector"


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest. ``importances`` are each feature's share of the variance reduction.

    ``known_codes`` maps each text feature's position to the category codes seen in training.
    """

    trees: RandomForestRegressionModel | None
    importances: tuple[float, ...]
    known_codes: Mapping[int, Sequence[int]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean prediction across all trees."""
        if self.trees is None:
            return df.withColumn(PREDICTION, lit(None).cast("double"))
        vector = _build_feature_vector(len(self.importances), self.known_codes)
        scored = self.trees.transform(df.withColumn(_VECTOR, vector)).drop(_VECTOR)
        return scored.withColumn(
            PREDICTION, when(col(FEATURES).isNotNull(), col(PREDICTION))
        )


@dataclass(frozen=True)
class RandomForest:
    """Random forest regression estimator.

    Text features are always treated as categorical, with one bin per value in the training data.
    Every task holds statistics for all bins, so a feature with more than ``max_categories``
    values raises ``ValueError``.
    """

    num_trees: int = 10
    max_depth: int = 4
    bins: int = 32
    seed: int = SEED
    max_categories: int = 100_000

    def fit(self, train_df: DataFrame, features: FeatureSet) -> ForestModel:
        """Train the trees level by level. ``train_df`` is read four times, so cache it."""
        for name, count in features.category_counts.items():
            if count > self.max_categories:
                raise ValueError(
                    f"{name} has {count} values; a forest takes {self.max_categories} at most"
                )
        num_features = len(features.names)
        text_positions = [*map(features.names.index, features.category_counts)]
        codes = (
            sort_array(collect_set(col(FEATURES)[i].cast("int")))
            for i in text_positions
        )
        num_rows, *seen_codes = train_df.agg(F.count("*"), *codes).first()
        known_codes = dict(zip(text_positions, seen_codes, strict=True))
        if not num_rows:
            return ForestModel(None, (0.0,) * num_features, known_codes)
        vector = _build_feature_vector(num_features, known_codes).alias(
            _VECTOR, metadata=_build_vector_metadata(num_features, known_codes)
        )
        model = RandomForestRegressor(
            featuresCol=_VECTOR,
            labelCol=LABEL,
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            maxBins=max([self.bins, *map(len, seen_codes)]),
            seed=self.seed,
        ).fit(train_df.select(vector, LABEL))
        return ForestModel(
            model, tuple(model.featureImportances.toArray().tolist()), known_codes
        )


def _build_feature_vector(
    num_features: int, known_codes: Mapping[int, Sequence[int]]
) -> Column:
    """Convert ``features`` to an MLlib vector, reindexing known categories from 0.

    Unseen categories share the next index. MLlib fails on a null vector, so rows without features
    get a placeholder.
    """

    def encode_feature(position: int) -> Column:
        value = col(FEATURES)[position]
        codes = known_codes.get(position)
        if not codes:
            return zeroifnull(value)
        code_to_index = {code: index for index, code in enumerate(codes)}
        lookup = nested_literal(
            [code_to_index.get(code) for code in range(codes[-1] + 1)], "array<double>"
        )
        return coalesce(get(lookup, value.cast("int")), lit(float(len(codes))))

    return array_to_vector(array(*map(encode_feature, range(num_features))))


def _build_vector_metadata(
    num_features: int, known_codes: Mapping[int, Sequence[int]]
) -> dict:
    """Build MLlib column metadata identifying the categorical features and their cardinalities."""
    attrs = defaultdict(list)
    for position in range(num_features):
        if position in known_codes:
            attrs["nominal"].append(
                {"idx": position, "num_vals": len(known_codes[position])}
            )
        else:
            attrs["numeric"].append({"idx": position})
    return {"ml_attr": {"attrs": attrs, "num_attrs": num_features}}
