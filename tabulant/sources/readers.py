"""Load CSV, JSON, delimited text and Parquet datasets, selecting the reader by file extension."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulant.functions.columns import to_struct_type
from tabulant.sources.file_sets import TEXT_FORMATS, FileSet, open_files
from tabulant.sources.folders import Folder

FORMATS = (*TEXT_FORMATS, "jsonl", "parquet")

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


class UnreadableDatasetError(ValueError):
    """Raised when no dataset can be read from a path. The message gives a one-line reason."""


def load_dataset(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a file, folder or glob as a single DataFrame.

    The format is ``file_format`` if given, falling back to the path's extension (case-insensitive)
    and then to each file's extension. See ``open_files`` for ``csv``, ``txt`` and ``json``;
    ``jsonl`` reads JSON Lines files of any size. Columns are merged by name. A ``schema`` selects
    columns by name and sets their types; without one, types are inferred from all records.

    Unreadable files are skipped with a warning. Raises ``UnreadableDatasetError`` if every file is
    unreadable or nothing exists at the path.
    """
    path, extension = str(path), _suffix(str(path))
    file_format = (file_format or (extension if extension in FORMATS else "")).lower()
    location = Folder(spark, path)
    if file_format not in FORMATS and (file_format or not location.exists()):
        raise UnreadableDatasetError(
            f"Unsupported file format: .{file_format or extension}"
        )
    if not location.exists():
        raise UnreadableDatasetError(f"No such file or folder: {path}")
    if file_format in ("parquet", "jsonl"):
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path) if file_format == "parquet" else reader.json(path)
        if file_format == "jsonl" and _CORRUPT_RECORD_COLUMN in df.columns:
            raise UnreadableDatasetError(f"Not every line of {path} is a JSON object")
        return df

    file_set = open_files(spark, path, file_format)
    _report_rejected_files(file_set)
    if schema is None:
        return file_set.table(file_set.infer_types())
    return file_set.table(
        {field.name: field.dataType.simpleString() for field in to_struct_type(schema)}
    )


def _suffix(path: str) -> str:
    _, dot, extension = path.rstrip("/").rpartition("/")[2].rpartition(".")
    return extension.lower() if dot else ""


def _report_rejected_files(file_set: FileSet) -> None:
    num_files, num_rejected = file_set.files.selectExpr(
        "count(*)", "count(problem)"
    ).first()
    if num_rejected:
        reason = "Cannot read {}: {}".format(
            *file_set.refused().orderBy("file_name").first()
        )
        if num_rejected == num_files:
            raise UnreadableDatasetError(reason)
        warnings.warn(
            f"Left out {num_rejected} of {num_files} files. {reason}", stacklevel=3
        )
