"""Validate that a dataset has enough rows and columns for analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabulant.sources.tables import create_local_df

# Minimum dataset dimensions and the corresponding user-facing error messages.
MIN_ROWS = 10
MIN_COLUMNS = 2
EMPTY = "Dataset is empty"
TOO_FEW_ROWS = "Dataset too small (minimum 10 rows required)"
TOO_FEW_COLUMNS = "Dataset must have at least 2 columns"
REJECTION_CODES = {
    EMPTY: "empty",
    TOO_FEW_ROWS: "too_few_rows",
    TOO_FEW_COLUMNS: "too_few_columns",
}


class InvalidDataset(ValueError):
    """Raised when a job's input dataset is too small to analyse."""


def get_shape_error(num_rows: int, num_columns: int) -> str | None:
    """Return the error message of the first failed shape check, or None if all pass."""
    checks = (
        (EMPTY, num_rows == 0 or num_columns == 0),
        (TOO_FEW_ROWS, num_rows < MIN_ROWS),
        (TOO_FEW_COLUMNS, num_columns < MIN_COLUMNS),
    )
    return next((message for message, failed in checks if failed), None)


def find_validation_error(df: DataFrame) -> str | None:
    """Return the shape error for ``df``, if any, fetching at most ``MIN_ROWS`` rows."""
    return get_shape_error(len(df.select().take(MIN_ROWS)), len(df.columns))


def require_valid_dataset(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InvalidDataset`` if it fails a shape check."""
    if error := find_validation_error(df):
        raise InvalidDataset(error)
    return df


def require_shape(num_rows: int, num_columns: int) -> None:
    """Raise ``InvalidDataset`` if ``get_shape_error`` reports an error."""
    if error := get_shape_error(num_rows, num_columns):
        raise InvalidDataset(error)


def validate_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per named dataset, with ``is_valid`` and the error ``message``, if any."""
    errors = {name: find_validation_error(df) for name, df in datasets.items()}
    rows = [(name, error is None, error) for name, error in errors.items()]
    return create_local_df(
        spark, rows, "dataset string, is_valid boolean, message string"
    )
