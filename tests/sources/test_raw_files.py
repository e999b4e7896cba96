"""Verify parsing of files stored one per row against Python's parsers. All bodies are synthetic."""

import json
import random
from datetime import datetime

from tabulant.operators.upload_columns import preview_uploads, profile_uploads
from tabulant.operators.uploads import (
    MAX_UPLOAD_BYTES,
    precheck_uploads,
    split_into_parts,
    validate_upload_contents,
)
from tabulant.plans import ingest
from tabulant.queries.datasets import LEDGER_SCHEMA, WEATHER_SCHEMA
from tabulant.sources.delimited_files import parse_delimited_files
from tabulant.sources.json_files import infer_json_fields
from tests import brute_force, expected_loads
from tests.samples import UPLOADS_SCHEMA
from tests.support import assert_rows, count_shuffles

FILES_SCHEMA = "file_id bigint, body string"

JSON_BODIES = [
    *(
        None,
        "",
        " ",
        "[]",
        "[{}]",
        "{}",
        "null",
        "[1]",
        "[null]",
        "[[{}]]",
        '[{}, "a"]',
    ),
    *(
        '[{"station": "a"}',
        "[{}] []",
        "[{}], [{}]",
        "[{},]",
        "[{'a': 1}]",
        '[{"temp_c": NaN}]',
    ),
    '[{"station": 5, "observed_on": "2023-02-29", "temp_c": "12", "rain_mm": true, "flags": "a"}]',
    '[{"station": " \\u00e9\\n", "Station": 1, "wind": [1], "flags": ["a", null, "a"]}]',
    '[{"wind": {"speed": "n/a", "heading": "N", "gust": {"top": 1}}, "flags": ["a", 1]}]',
    '[{"temp_c": 1e2, "rain_mm": 12345678901234567890123, "wind": null, "flags": [], "ok": true}]',
    '[{"temp_c": 0.1234567890123456789, "big": 9223372036854775808, "never": null, "": 1}]',
    json.dumps([{"observed_on": "2024-02-29", "wind": {"speed": 3}}] * 2, indent=2),
    *(
        '[{"station":"a"}]], "x": [1',
        '[{"station":"b"}]], "complete": true} junk',
        '[{}], "x": 1',
    ),
    *(
        "[{}]}}",
        '[{}], "": [{}]',
        '["{}"]',
        '[{"a": "\\"}]',
        '[{"a": "\t"}]',
        '[{"a": 01}]',
    ),
    '[{"station":"e","wind":{"speed":3,"x":{"k":1,"k":2}}},{"station":"e2"}]',
    '[{"station": "first", "station": "\'last\\"", "wind": {"speed": 1, "speed": null}}]',
    '[{"wind": {"speed": 1}, "wind": 2, "flags": ["{", "[1]", "\'"], "temp_c": -0.0}]',
    "[" + '{"deep": ' * 20 + "1" + "}" * 20 + ", {}]",
    *(
        '[{"a": "},{"} , {"a": [{}, {}]},{}]',
        ",{},{}]",
        "[{},{}",
        "[{}[{},{}]",
        "[{},{},]",
    ),
]
LAYOUT_BODIES = [
    '{"a": {"0": 1, "x": 2.5, "0": 3}, "b": {"y": "1", "x": null}, "c": {}}',
    '{"a": {"gone": 1}, "a": {"0": [1, "s"]}, "A": {"0": {"k": "v\\"\\\\"}}}',
    '{"a": 1, "b": ""}\r\n\n{"a": true}\n{}\n',
    *(
        '{"a": 1}',
        '{"a": {}}',
        '{\n"a": 1}',
        '{"a": 1} {"a": 2}',
        '{"a": {"0": 1}} x',
        "{}\n[{}]",
    ),
]
LEDGER_BODIES = [
    *(None, "", "account", "account,memo\r\n", 'account,memo\na,"open\nb,c'),
    'memo\taccount\tamount\r\n"a\tb\r\nc"\tX \t-1.50\r\n\r\n,\ty\t12,50\tsurplus',
    'booked_on,account,amount,memo\n2024-02-29,a\\,1e3,"""q"""\n31.04.2023\n,,,\n"",b,+1,5" disk',
    "Account,memo\na,tab\there\n \n",
    f'account,memo\na,"{"x,""y" * 30_000}"',
]


def generate_fuzzed_bodies(header, count):
    """Generate bodies with the given header and a random mix of quotes, delimiters and line endings."""
    rng = random.Random(7)
    tokens = ['"', '""', ",", ",", "\t", "\n", "\r\n", "a", "1", " "]
    return [
        header + "".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(count)
    ]


def sample_uploads():
    rows = "".join(f"{n},x{n % 3},-{n}.5,\n" for n in range(9))
    bodies = {
        "ok.CSV": f'\ufeffn,"a ""b""",n,\n{rows}\n"9","y\nz"',
        "mixed.csv": f"a,b,c,d\r\n{rows}1e3,,,4",
        "short.csv": f"a,b,c,d\n{rows}",
        "overlong.csv": f"a,b,c\n{rows}{rows}",
        "open.csv": f'a,b,c,d\n{rows}{rows}"',
        "tabs.csv": "a\tb\n" * 11,
        "tabs.txt": "a\tb\n" * 11,
        "header.txt": "a,b",
        "blank.csv": " \r\n\n",
        "binary.csv": None,
        "keys.json": json.dumps([{"a": {"x": 1}}] * 9 + [{"A": None}]),
        **{f"{number}.json": body for number, body in enumerate(JSON_BODIES)},
        **{
            f"{number}.txt": body
            for number, body in enumerate(generate_fuzzed_bodies("a,b\n", 200))
        },
        **dict.fromkeys(
            ["csv", "a.csv ", "a.csv.exe", "a.", "a.pdf", "a.XLSX"], "a,b\n" * 11
        ),
    }
    uploaded_at = datetime(2024, 3, 10, 2, 30)
    uploads = [
        (i, name, MAX_UPLOAD_BYTES, uploaded_at, bodies[name])
        for i, name in enumerate(bodies)
    ]
    return [
        *uploads,
        (-1, "huge.csv", MAX_UPLOAD_BYTES + 1, uploaded_at, bodies["ok.CSV"]),
    ]


def parse_displayed_values(cells):
    """Parse each cell's display text into a value, since nested objects may retain duplicate keys."""
    return {
        tuple(cell[:3]): json.loads(cell[-1]) if cell[-1] != cell[4] else cell[-1]
        for cell in cells
    }


def test_json_files_are_loaded_or_marked_unreadable(spark, table, tmp_path):
    files = list(enumerate(JSON_BODIES))
    output_dir = str(tmp_path / "weather")
    loaded_df = ingest.load_json_files(
        table(FILES_SCHEMA, files), WEATHER_SCHEMA, output_dir
    )
    assert_rows(loaded_df, expected_loads.expected_weather_records(files))
    unreadable = [
        (i,) for i, body in files if brute_force.read_json_objects(body) is None
    ]
    assert_rows(
        spark.read.parquet(f"{output_dir}/status=unreadable").select("file_id"),
        unreadable,
    )


def test_json_fields_are_inferred_at_any_depth(table):
    files = list(enumerate(JSON_BODIES))
    assert_rows(
        infer_json_fields(table(FILES_SCHEMA, files)),
        expected_loads.expected_json_fields(files),
    )
    assert_rows(infer_json_fields(table(FILES_SCHEMA, files[:4])), [])


def test_colliding_dotted_and_nested_paths_count_once_per_record(table):
    body = json.dumps([{"a.b": 1, "a": {"b": None}}] * 2 + [{"a": {"b": 2}}])
    expected = [("a", "struct", 3, 0, 3), ("a.b", "bigint", 3, 0, 3)]
    assert_rows(infer_json_fields(table(FILES_SCHEMA, [(1, body)])), expected)


def test_all_json_layouts_are_loaded_as_tables_or_rejected(spark, table, tmp_path):
    files = list(enumerate(JSON_BODIES + LAYOUT_BODIES))
    cells_df = ingest.load_json_tables(table(FILES_SCHEMA, files), str(tmp_path))
    expected = list(expected_loads.expected_json_cells(files))
    assert_rows(cells_df.drop("shown"), [row[:-1] for row in expected])
    assert parse_displayed_values(cells_df.collect()) == parse_displayed_values(
        expected
    )
    rejected = [(i,) for i, body in files if brute_force.read_json_table(body) is None]
    assert_rows(spark.read.parquet(f"{tmp_path}/refused").select("file_id"), rejected)


def test_delimited_files_are_loaded_or_marked_no_rows(spark, table, tmp_path):
    files = list(enumerate(LEDGER_BODIES))
    output_dir = str(tmp_path / "ledger")
    loaded_df = ingest.load_delimited_files(
        table(FILES_SCHEMA, files), LEDGER_SCHEMA, output_dir
    )
    assert_rows(loaded_df, expected_loads.expected_ledger_records(files))
    no_rows_df = spark.read.parquet(f"{output_dir}/status=no_rows").select("file_id")
    assert_rows(no_rows_df, [(i,) for i in range(5)])


def test_fuzzed_delimited_files_match_python_parser(table):
    files = list(
        enumerate(
            generate_fuzzed_bodies("account,memo\n", 500)
            + generate_fuzzed_bodies("memo\tamount\r\n", 500)
        )
    )
    records_df = parse_delimited_files(table(FILES_SCHEMA, files), LEDGER_SCHEMA)
    assert count_shuffles(records_df) == 0
    assert_rows(
        records_df.filter("record_no IS NOT NULL"),
        expected_loads.expected_ledger_records(files),
    )


def test_intake_validates_all_uploads_and_stores_accepted_files(spark, table, tmp_path):
    uploads = sample_uploads()
    output_dir = str(tmp_path / "intake")
    expected = list(expected_loads.expected_upload_intake(uploads))
    assert len({verdict for _, _, verdict, *_ in expected}) == 8
    assert_rows(
        ingest.take_in_uploads(table(UPLOADS_SCHEMA, uploads), output_dir), expected
    )
    expected_stored = [
        (result[3], upload[-1])
        for upload, result in zip(uploads, expected)
        if result[3]
    ]
    assert_rows(
        spark.read.parquet(f"{output_dir}/kept").select("stored_name", "body"),
        expected_stored,
    )


def test_accepted_uploads_are_previewed_and_profiled_with_per_file_schema(table):
    uploads = sample_uploads()
    prechecked_df = precheck_uploads(table(UPLOADS_SCHEMA, uploads))
    profiles = list(expected_loads.expected_upload_profiles(uploads))
    assert len(profiles) == 12
    assert_rows(profile_uploads(prechecked_df), profiles)
    assert_rows(
        preview_uploads(prechecked_df), expected_loads.expected_upload_previews(uploads)
    )


def test_quoted_newlines_at_chunk_boundaries_do_not_affect_results(table):
    multiline_body = (
        '\ufeff"a\nb",c\r\n\n' + '"x\n",""""\n\r\n1,"\r\n\n"\n5" disk,"""\n"\n' * 4
    )
    bodies = [
        multiline_body,
        *(text + "\n1,2" * 10 for text in generate_fuzzed_bodies("a,b\n", 200)),
    ]
    uploaded_at = datetime(2024, 1, 1)
    uploads = sample_uploads() + [
        (1000 + i, "a.txt", 1, uploaded_at, body) for i, body in enumerate(bodies)
    ]
    uploads.append(
        (
            2000,
            "a.json",
            1,
            uploaded_at,
            json.dumps([{"b": 1}, {"a": "x", "b": 2}] + [{}] * 9),
        )
    )
    prechecked_df = precheck_uploads(table(UPLOADS_SCHEMA, uploads))
    assert_rows(
        validate_upload_contents(prechecked_df, chunk_records=1),
        expected_loads.expected_upload_intake(uploads),
    )
    assert_rows(
        preview_uploads(prechecked_df, chunk_records=2),
        expected_loads.expected_upload_previews(uploads),
    )


def test_split_into_parts_preserves_body(table):
    parts_df = split_into_parts(
        table(FILES_SCHEMA, [(1, "a\U0001f600\r\nb"), (2, ""), (3, None)]), 2
    )
    expected = [
        (1, 0, "a\U0001f600"),
        (1, 1, "\r\n"),
        (1, 2, "b"),
        (2, 0, ""),
        (3, None, None),
    ]
    assert_rows(parts_df, expected)
