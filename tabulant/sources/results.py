"""Save job results as JSON under timestamped names so that runs never overwrite each other."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    split,
    substring_index,
    to_timestamp_ntz,
)
from pyspark.sql.types import StructType

from tabulant.functions.dates import TIMESTAMP_FORMAT, TIMESTAMP_PATTERN
from tabulant.sources.folders import Folder

# Results are named <timestamp>_<base_name>_results.json.
RESULT_SUFFIX = "_results.json"
SUMMARY_FILE = "summary.json"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def utc_now() -> datetime:
    """Return the current naive UTC time, so timestamped names sort correctly across DST changes."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class ResultStore:
    """A folder of saved job results.

    A summary of bounded size is stored as one indented JSON file. A result that scales with the
    data is written by the executors as a folder of JSON Lines files, using the same naming scheme.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def save(self, base_name: str, summary: Mapping, at: datetime | None = None) -> str:
        """Save a timestamped summary and return its name. Non-JSON values are written as strings."""
        name, at = self._claim(base_name, at)
        self._folder.write_text(name, _to_json(summary, at))
        return name

    def save_table(
        self, base_name: str, df: DataFrame, at: datetime | None = None
    ) -> str:
        """Save all rows of ``df`` and return the result's name."""
        name, _ = self._claim(base_name, at)
        df.write.options(**_JSON_OPTIONS).json(f"{self.path}/{name}")
        return name

    def save_tables(
        self, base_name: str, summary: Mapping, tables: Mapping[str, DataFrame]
    ) -> str:
        """Save each table to a subfolder, then write the summary and return the result's name."""
        name, at = self._claim(base_name, None)
        for table_name, df in tables.items():
            df.write.options(**_JSON_OPTIONS).json(f"{self.path}/{name}/{table_name}")
        self._folder.write_text(f"{name}/{SUMMARY_FILE}", _to_json(summary, at))
        return name

    def names(self, base_name: str) -> list[str]:
        """Return the names of the results saved under ``base_name``, oldest first."""
        name_pattern = re.compile(
            TIMESTAMP_PATTERN + re.escape(_build_result_suffix(base_name))
        )
        return [
            name
            for name in self._folder.names(f"*{_build_result_suffix(base_name)}")
            if name_pattern.fullmatch(name)
        ]

    def is_empty(self) -> bool:
        """Return whether the store contains no results from any job."""
        return self._folder.last_name(f"*{RESULT_SUFFIX}") is None

    def load(self, name: str) -> dict:
        """Load a summary written by ``save``."""
        return json.loads(self._folder.read_text(name))

    def history(self, base_name: str, schema: StructType | str) -> DataFrame:
        """Read all ``save_table`` results for ``base_name``, adding ``result_name`` and ``run_ts``."""
        paths = [f"{self.path}/{name}" for name in self.names(base_name)]
        if not paths:
            raise FileNotFoundError(f"No results named {base_name} in {self.path}")
        results = self._spark.read.schema(schema).options(**_JSON_OPTIONS).json(paths)
        parent_folder = element_at(
            split(results.metadataColumn("_metadata").file_path, "/"), -2
        )
        run_timestamp = substring_index(parent_folder, "_", 2)
        return results.withColumns(
            {
                "result_name": concat(
                    run_timestamp, lit(_build_result_suffix(base_name))
                ),
                "run_ts": to_timestamp_ntz(run_timestamp, lit("yyyyMMdd_HHmmss")),
            }
        )

    def _claim(self, base_name: str, at: datetime | None) -> tuple[str, datetime]:
        """Return an unused result name and its timestamp.

        On a name collision, try the next second, or raise ``FileExistsError`` if ``at`` was given.
        """
        timestamp = at or utc_now()
        while self._folder.holds(
            name := timestamp.strftime(TIMESTAMP_FORMAT)
            + _build_result_suffix(base_name)
        ):
            if at is not None:
                raise FileExistsError(f"{self.path}/{name}")
            timestamp += timedelta(seconds=1)
        return name, timestamp


def _build_result_suffix(base_name: str) -> str:
    """Build the suffix after the timestamp, replacing path and glob metacharacters with dashes."""
    return "_" + re.sub(r"[/\\:*?\[\]{}]", "-", base_name) + RESULT_SUFFIX


def _to_json(summary: Mapping, at: datetime) -> str:
    content = _json_safe({"timestamp": at.isoformat(" ", "seconds"), **summary})
    return json.dumps(content, indent=4, default=str)


def _json_safe(value):
    if isinstance(value, Mapping):
        return {str(key): _json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_json_safe(item) for item in value]
    return (
        str(value) if isinstance(value, float) and not math.isfinite(value) else value
    )
