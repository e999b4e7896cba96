"""Ingest raw files into typed tables and report everything that failed to load.

Each job writes new Parquet tables under ``folder`` and returns rows read back from them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tabulant.operators.uploads import (
    MAX_UPLOAD_BYTES,
    PASSED,
    precheck_uploads,
    split_into_parts,
    validate_upload_contents,
)
from tabulant.sources.csv_lines import parse_with_schema
from tabulant.sources.delimited_files import parse_delimited_files
from tabulant.sources.file_sets import open_files
from tabulant.sources.json_files import (
    detect_layouts,
    extract_json_cells,
    parse_json_files,
)
from tabulant.sources.tables import repartition_to_cores, write_table

_STATUS = "status"


def take_in_uploads(
    uploads: DataFrame, folder: str, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Write the uploads that pass the precheck to ``kept``, and all verdicts to ``report``.

    A long body is split across several rows; concatenate them in ``part_no`` order to restore it.
    """
    prechecked_df = precheck_uploads(uploads, max_bytes)
    write_table(
        split_into_parts(prechecked_df.filter(col("outcome") == PASSED)),
        f"{folder}/kept",
    )
    return write_table(validate_upload_contents(prechecked_df), f"{folder}/report")


def load_declared_csv(
    lines_df: DataFrame, schema: StructType | str, folder: str
) -> DataFrame:
    """Parse CSV lines with ``schema`` and return every record, typed or with a ``reject_reason``.

    A single pass writes valid records to ``status=accepted``, and rejected lines with their raw
    text and reason to ``status=quarantined``.
    """
    status = when(col("reject_reason").isNull(), "accepted").otherwise("quarantined")
    records_df = parse_with_schema(lines_df, schema).withColumn(_STATUS, status)
    return write_table(records_df, folder, [_STATUS]).drop(_STATUS, "rejected_text")


def load_json_files(
    files_df: DataFrame, schema: StructType | str, folder: str
) -> DataFrame:
    """Load the records of all readable JSON files.

    A single pass writes them to ``status=loaded``, and lists the other files in
    ``status=unreadable`` and ``status=no_rows``.
    """
    status = (
        when(col("record_no").isNotNull(), "loaded")
        .when(col("readable"), "no_rows")
        .otherwise("unreadable")
    )
    records_df = parse_json_files(repartition_to_cores(files_df), schema).withColumn(
        _STATUS, status
    )
    return _filter_loaded(write_table(records_df.drop("readable"), folder, [_STATUS]))


def load_delimited_files(
    files_df: DataFrame, schema: StructType | str, folder: str
) -> DataFrame:
    """Load the records of all delimited files.

    A single pass writes them to ``status=loaded``, and lists the files that yielded no records in
    ``status=no_rows``.
    """
    status = when(col("record_no").isNotNull(), "loaded").otherwise("no_rows")
    records_df = parse_delimited_files(
        repartition_to_cores(files_df), schema
    ).withColumn(_STATUS, status)
    return _filter_loaded(write_table(records_df, folder, [_STATUS]))


def load_json_tables(files_df: DataFrame, folder: str) -> DataFrame:
    """Load every value from JSON files, inferring the schema and layout of each file separately.

    Writes the values to ``cells``, and the unreadable files with their errors to ``refused``.
    """
    layouts_df = detect_layouts(
        repartition_to_cores(files_df.select("file_id", "body")), "file_id"
    )
    write_table(layouts_df.select("file_id", "problem").dropna(), f"{folder}/refused")
    return write_table(extract_json_cells(layouts_df, "file_id"), f"{folder}/cells")


def load_folder(
    spark: SparkSession, path: str, folder: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Load all CSV, text and JSON files under ``path``, tagging each record with its ``file_name``.

    ``types`` maps the columns to load to their target types; the default is all columns with
    inferred types. Writes the table to ``records``, and the unreadable files with their errors to
    ``refused``.
    """
    files = open_files(spark, path)
    write_table(files.refused(), f"{folder}/refused")
    return write_table(
        files.table(types or files.infer_types(), "file_name"), f"{folder}/records"
    )


def describe_folder(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Report the type, nulls and data size of every column of the files under ``path``.

    Writes the statistics to ``columns``, and the unreadable files with their errors to ``refused``.
    """
    files = open_files(spark, path)
    write_table(files.refused(), f"{folder}/refused")
    return write_table(files.describe(), f"{folder}/columns")


def _filter_loaded(df: DataFrame) -> DataFrame:
    return df.filter(col(_STATUS) == "loaded").drop(_STATUS)
