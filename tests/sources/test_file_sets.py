"""Verify loading of on-disk directories against Python's parsers. All file contents are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tabulant.sources.file_sets import open_files
from tabulant.sources.readers import UnreadableDatasetError, load_dataset
from tests import expected_loads
from tests.sources.test_raw_files import generate_fuzzed_bodies
from tests.support import assert_rows, session_settings

DELIMITED = {
    "tab.txt": "a\tb\r\n1\t2,5\r\n\r\n",
    "comma.TXT": "a,b\n7,8",
    "other order+%.csv": '\ufeff\n"b",a,A\n3,4,x,surplus\n"b",a,A\n5\n',
    "names.csv": ",n,n,n.1,n\n1,2,3,4,5\n",
    "header.csv": "a,only here",
    "blank.csv": "\n",
    "empty.csv": "",
    "open.csv": 'a,lost\n1,2\n3,"4\n5,6\n',
    "breaks.csv": '"a\nz",b\n'
    + '"one\r\n\ntwo ""x""\n",5" disk\r\n1,","\n"\n","\n"\n' * 12,
}


def write(directory, files):
    for name, body in files.items():
        (directory / name).write_bytes(body.encode())
    return str(directory)


@pytest.mark.parametrize("block_bytes", ["128MB", "29"])
def test_uses_per_file_headers_regardless_of_partition_size(
    spark, tmp_path, block_bytes
):
    files = DELIMITED | {
        f"{i}.txt": text for i, text in enumerate(generate_fuzzed_bodies("a,b\n", 12))
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        file_set = open_files(spark, write(tmp_path, files))
        expected_by_file = {
            name: expected_loads.expected_file_records(name, body)
            for name, body in files.items()
        }
        columns = ["a", "b", "A", "a\nz", "n.2", "Unnamed: 0"]
        expected = [
            (file_name, *map(record.get, columns))
            for file_name, parsed in expected_by_file.items()
            for record in (parsed[1] if parsed else ())
        ]
        assert_rows(file_set.table(dict.fromkeys(columns, "string"), "file"), expected)
        assert_rows(
            file_set.describe(), expected_loads.expected_file_columns(files.items())
        )
    rejected = [(name,) for name, parsed in expected_by_file.items() if parsed is None]
    assert_rows(file_set.refused().select("file_name"), rejected)


def test_unions_mixed_formats_and_json_layouts_with_inferred_types(spark, tmp_path):
    files = {
        "a.csv": "n,code,day,N\n1,7,2024-02-29,true",
        "columns.json": json.dumps({"n": {"0": 2.5, "1": 3}, "code": {"1": "007"}}),
        "lines.JSON": '{"n": 4, "code": null, "day": "2024-01-01", "N": false, "tags": ["x"]}\n{}',
        "cut.json": '[{"n": 9}',
        "notes.pdf": "n\n9",
    }
    with pytest.warns(UserWarning, match="Left out 2 of 5 files. Cannot read cut.json"):
        df = load_dataset(spark, write(tmp_path, files))
    types = {"n": "double", "code": "string", "day": "date", "N.1": "boolean"}
    assert df.dtypes == [*types.items(), ("tags", "array<string>")]
    expected = [
        (1.0, "7", date(2024, 2, 29), True, None),
        (2.5, None, None, None, None),
        (3.0, "007", None, None, None),
        (4.0, None, date(2024, 1, 1), False, ["x"]),
        (None,) * 5,
    ]
    assert_rows(df, expected)


@pytest.mark.parametrize("as_array", [False, True])
def test_single_json_file_is_parsed_by_multiple_tasks(spark, tmp_path, as_array):
    objects = [json.dumps({"n": number}) for number in range(9_000)]
    body = f"[{','.join(objects)}]" if as_array else "\n".join(objects)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        df = open_files(spark, write(tmp_path, {"a.json": body})).table({"n": "int"})
        rows = df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.n for row in rows) == list(range(9_000))
    assert len({row.task for row in rows}) > 1


def test_split_json_file_is_loaded_or_rejected_atomically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tabulant.sources.json_files.CHUNK_OBJECTS", 2)
    # The last three files are intentionally malformed.
    files = {
        "marked +%.json": '\ufeff{"n": 1}\r\n\n' + ' {"n": 1} \n' * 8,
        "array.json": "\ufeff[\n" + '{"n": 2},\n' * 6 + '{"n": 2}\n]',
        "columns.json": '{"n":\n{"0": 3, "1": 3}\n}',
        "single.json": '{"n": 4}\n',
        "late.json": '{"n": 5}\n' * 9 + '{"n": 5} {}',
        "cut.json": "[" + '{"n": 6},' * 9,
        "blank.json": "\n",
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "29"}):
        file_set = open_files(spark, write(tmp_path, files))
        assert_rows(
            file_set.table({"n": "int"}), [(1,)] * 9 + [(2,)] * 7 + [(3,), (3,), (4,)]
        )
    assert_rows(file_set.refused().select("file_name"), zip(list(files)[-3:]))


@pytest.mark.parametrize(
    ("name", "body"),
    [("a.json", '[{"a": 1}'), ("a.csv", 'a\n"b'), ("a.jsonl", '{"a": 1}\n{')],
)
def test_unreadable_file_raises_single_line_error(spark, tmp_path, name, body):
    with pytest.raises(UnreadableDatasetError, match=rf"\A.*{name}.*\Z"):
        load_dataset(spark, f"{write(tmp_path, {name: body})}/{name}")


def test_declared_schema_selects_columns_by_name(spark, tmp_path):
    input_dir = write(tmp_path, {"part-0": "a,b\n1,x\noops,y"})
    assert_rows(
        load_dataset(spark, input_dir, "csv", "b string, a int"),
        [("x", 1), ("y", None)],
    )
