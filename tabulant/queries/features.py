"""Feature preparation: string indexing, vector assembly, scaling and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.operators.features import FEATURES, assemble, standardize
from tabulant.operators.splits import (
    SPLIT,
    split_at_random,
    split_by_key,
    with_split_sizes,
)
from tabulant.operators.summary import summarize
from tabulant.operators.text_index import fit_text_index
from tabulant.queries.datasets import RIDE_MEASURES, results_store
from tabulant.sources.tables import read_table

RIDE_CATEGORIES = (
    "pickup_zone",
    "vehicle_class",
    "pay_method",
    "weather",
    "promo_code",
)
MIXED_FEATURES = (
    "distance_km",
    "vehicle_class",
    "duration_min",
    "pay_method",
    "passengers",
    "weather",
    "tolls",
    "pickup_zone",
)
SCALED_FEATURES = ("distance_km", "climb_m", "odometer_m", "tariff_no")


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the categorical ride columns by descending frequency.

    Returns one row per column and value. The indices encode the strings in feature vectors.
    """
    return fit_text_index(read_table(spark, data_dir, "rides"), RIDE_CATEGORIES).codes


def feature_vectors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Assemble one vector per complete ride and save the feature order and dropped row count.

    Categorical columns are encoded by their ``string_index``, so any model can consume the rows.
    """
    assembled = assemble(read_table(spark, data_dir, "rides"), MIXED_FEATURES)
    report = {
        "features": assembled.feature_names,
        "dropped_rows": assembled.dropped_rows,
    }
    results_store(spark, folder).save("feature_vectors", report)
    return assembled.rows.select("ride_id", "fare", FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale four ride features of very different magnitudes to unit standard deviation.

    Returns one row per complete ride. Without scaling, ``odometer_m`` would dominate distances.
    """
    scaled_df = standardize(read_table(spark, data_dir, "rides"), SCALED_FEATURES)
    return scaled_df.select("ride_id", *(f"{name}_scaled" for name in SCALED_FEATURES))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the meter readings 80/20 into train and test sets.

    Returns one row per reading with its split and split size. Use for tables without a usable key.
    """
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "kwh", "received_at"
    )
    return with_split_sizes(split_at_random(readings))


def keyed_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rides 80/20 by ID and compare the train and test summary statistics.

    Returns one row per split and measure. Test error is only reliable if the distributions match.
    """
    rides = split_by_key(read_table(spark, data_dir, "rides"), "ride_id")
    return summarize(rides, RIDE_MEASURES, by=[SPLIT]).select(
        SPLIT, "column_name", "num_rows", "finite_count", "mean", "std"
    )
