"""Tests for dataset readers, the result store, file I/O and incremental tables."""

import json
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabulant.sources import batch_log
from tabulant.sources.folders import Folder, list_files, write_files
from tabulant.sources.readers import load_dataset
from tabulant.sources.running_table import IncrementalTable, upsert_by
from tabulant.sources.tables import repartition_to_cores, write_table
from tests.support import NAN, assert_rows, count_shuffles

NOON = datetime(2024, 1, 31, 12)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("a.CSV", 'n,note\n1,"a,""b""\\"\n2,\n'),
        ("comma.txt", 'n,note\n1,"a,""b""\\"\n2,\n'),
        ("tab.txt", 'n\tnote\r\n1\ta,"b"\\\r\n2\t\r\n'),
        ("a.json", json.dumps([{"n": 1, "note": 'a,"b"\\'}, {"n": 2}], indent=2)),
        ("a.jsonl", '{"n": 1, "note": "a,\\"b\\"\\\\"}\n{"n": 2}\n'),
    ],
)
def test_load_dataset_selects_reader_by_extension(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert_rows(load_dataset(spark, tmp_path / name), [(1, 'a,"b"\\'), (2, None)])


@pytest.mark.parametrize("name", ["a.pdf", "a.xlsx", "csv", "a.csv/b"])
def test_load_dataset_rejects_unsupported_extensions(spark, name):
    with pytest.raises(ValueError, match="Unsupported"):
        load_dataset(spark, name)


def test_repartitions_only_tables_with_fewer_files_than_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    single_file_df = write_table(
        spark.range(100, numPartitions=1), str(tmp_path / "few")
    )
    multi_file_df = write_table(
        spark.range(cores, numPartitions=cores), str(tmp_path / "many")
    )
    assert count_shuffles(repartition_to_cores(single_file_df)) == (cores > 1)
    assert count_shuffles(repartition_to_cores(multi_file_df)) == 0


def test_summaries_are_strict_json_and_never_overwritten(store):
    name = store.save(
        "a/b", {"day": date(2024, 1, 2), "scores": {1: NAN, 2: 0.0}}, NOON
    )
    assert name == "20240131_120000_a-b_results.json"
    expected = {
        "timestamp": str(NOON),
        "day": "2024-01-02",
        "scores": {"1": "nan", "2": 0.0},
    }
    assert store.load(name) == expected
    with pytest.raises(FileExistsError):
        store.save("a/b", {}, NOON)
    later_names = [store.save("a/b", {"run": run}) for run in range(3)]
    store.save("other_a/b", {})
    assert store.names("a/b") == [name, *later_names]


def test_saved_tables_round_trip_exactly(table, store):
    rows = [
        (2**63 - 1, datetime(2024, 3, 10, 2, 30, 0, 123456), 0.1),
        (None, None, None),
    ]
    df = table("id bigint, at timestamp_ntz, x double", rows)
    runs = {
        store.save_table("my 100%", df, ts): ts
        for ts in (NOON, datetime(2024, 3, 10, 2, 30))
    }
    expected = [(*row, *run) for row in rows for run in runs.items()]
    assert_rows(store.history("my 100%", df.schema), expected, tolerance=0)


def test_written_files_are_listed_with_their_sizes(spark, table, tmp_path):
    files_df = table(
        "name string, body string", [("é %20.json", "é"), ("empty", ""), ("no", None)]
    )
    folder = tmp_path / "a folder"
    assert write_files(files_df, str(folder), col("name"), col("body")) == 2
    with pytest.raises(FileExistsError):
        write_files(files_df, str(folder), col("name"), lit("replaced"))
    (folder / "inner.json").mkdir()
    (folder / "_SUCCESS").touch()
    listing_df = list_files(spark, [str(folder), str(tmp_path / "absent")])
    expected = [("é %20.json", 2, "2.00 B"), ("empty", 0, "0.00 B")]
    assert_rows(
        listing_df.dropna().select("file_name", "size_bytes", "size_text"), expected
    )


def test_file_listing_is_distributed_and_includes_empty_files(spark, tmp_path):
    expected = [(f"{i}.txt", i % 3) for i in range(200)]
    for name, size in expected:
        (tmp_path / name).write_text("x" * size)
    listing_df = list_files(spark, [str(tmp_path)])
    assert_rows(listing_df.select("file_name", "size_bytes"), expected)
    assert listing_df.inputFiles() == []
    assert listing_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert list_files(spark, [str(tmp_path / "absent")]).count() == 0


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    target = IncrementalTable(spark, tmp_path, col("year"))
    upsert = upsert_by(["year"])
    schema = "year int, total int"
    assert target.merge(1, table(schema, []), upsert)
    assert_rows(target.read(), [])
    assert target.merge(2, table(schema, [(2023, 1), (2024, 1), (None, 1)]), upsert)
    assert target.merge(12, table(schema, [(2024, 2), (None, 2), (-5, 2)]), upsert)
    assert not target.merge(2, table(schema, [(2023, 9)]), upsert)
    assert_rows(target.read(), [(2023, 1), (2024, 2), (None, 2), (-5, 2)])
    assert len(list(tmp_path.glob("data/*/_section=2023"))) == 1


def test_failure_before_commit_preserves_previous_state(
    spark, table, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    target = IncrementalTable(spark, tmp_path)
    upsert = upsert_by(["key"])
    target.merge(1, table("key int", [(1,)]), upsert)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", fail_commit)
        target.merge(2, table("key int", [(2,)]), upsert)
    assert_rows(target.read(), [(1,)])
    target.merge(2, table("key int", [(2,)]), upsert)
    assert len(target.superseded_folders()) == 2
    for folder in target.superseded_folders():
        shutil.rmtree(folder)
    assert_rows(target.read(), [(1,), (2,)])


def test_batch_log_is_compacted_periodically(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 2)
    log = batch_log.BatchLog(
        spark, str(tmp_path), lambda df: df.agg(F.sum("n").alias("n"))
    )
    batch_ids = (0, 1, 1, 2, 3, 4, 5, 6, 3)
    appended = [
        log.append(batch_id, table("n bigint", [(10**batch_id,)]))
        for batch_id in batch_ids
    ]
    assert appended.count(False) == 2 and len(log.superseded_folders()) == 8
    for folder in log.superseded_folders():
        shutil.rmtree(folder)
    assert_rows(log.read(), [(1_111_111,)])
