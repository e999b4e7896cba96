"""Queries for ingesting, loading and previewing raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.operators.upload_columns import preview_uploads, profile_uploads
from tabulant.operators.uploads import precheck_uploads
from tabulant.plans import ingest
from tabulant.plans.preview import preview_csv
from tabulant.queries.datasets import (
    HOMES_SCHEMA,
    LEDGER_SCHEMA,
    WEATHER_SCHEMA,
    read_homes,
)
from tabulant.sources.json_files import infer_json_fields
from tabulant.sources.tables import read_table
from tabulant.workspace import new_folder


def upload_intake(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate uploads by file extension and size, and report the status of each.

    Returns one row per upload, so users can be told why a file was rejected. The accepted files and
    the report are written as tables.
    """
    folder = folder or new_folder(spark, "intake")
    uploads = read_table(spark, data_dir, "uploads")
    return ingest.take_in_uploads(uploads, folder)


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview types, missing values and first ten values of each accepted CSV, text or JSON upload.

    Returns one row per upload and column, shown to the user before they choose an analysis.
    """
    return preview_uploads(precheck_uploads(read_table(spark, data_dir, "uploads")))


def upload_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of every accepted CSV upload, using each file's own header.

    Returns one row per upload and column position, with missing and distinct string counts, plus
    moments for plain decimal columns. Batching all files avoids one Spark job per small file.
    """
    return profile_uploads(
        precheck_uploads(read_table(spark, data_dir, "uploads")).filter(
            "suffix = 'csv'"
        )
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the size, inferred types, missing values and first ten records of the home listings.

    Returns one row per column. Types are inferred from all records, so a single malformed value
    shows up here as a string column instead of failing a downstream job.
    """
    return preview_csv(read_homes(spark, data_dir))


def csv_declared_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the home listings with an explicit schema, quarantining lines that don't conform.

    Returns one row per record, with either typed values or a rejection reason. The explicit schema
    keeps column types stable regardless of the input.
    """
    folder = folder or new_folder(spark, "homes")
    lines = read_table(spark, data_dir, "homes_csv")
    return ingest.load_declared_csv(lines, HOMES_SCHEMA, folder)


def json_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the weather files into one typed table and report unreadable files.

    Returns one row per observation, numbered within its file. Invalid values become null without
    causing the record or file to be rejected.
    """
    folder = folder or new_folder(spark, "weather")
    files = read_table(spark, data_dir, "weather_json")
    return ingest.load_json_files(files, WEATHER_SCHEMA, folder)


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the weather records and report how often it is missing.

    Returns one row per dotted field path. Use it to define or validate the ``json_load`` schema.
    """
    return infer_json_fields(read_table(spark, data_dir, "weather_json"))


def json_table_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load each repair ticket JSON file as a table with its own schema.

    Returns one row per file, row label and column. The layout (record array, column-oriented object
    or JSON Lines) is detected from the content. Unsupported files are reported with a reason.
    """
    folder = folder or new_folder(spark, "json-tables")
    files = read_table(spark, data_dir, "repair_files").filter(
        "file_name ILIKE '%.json'"
    )
    return ingest.load_json_tables(files, folder)


def delimited_text_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the tab- or comma-separated ledger files into one typed table.

    Returns one row per ledger entry, numbered within its file. Column order may vary between files.
    Files that yield no entries are reported separately.
    """
    folder = folder or new_folder(spark, "ledger")
    files = read_table(spark, data_dir, "ledger_txt")
    return ingest.load_delimited_files(files, LEDGER_SCHEMA, folder)
