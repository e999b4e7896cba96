"""Test parsing of CSV data stored as one line per row. All malformed lines are synthetic."""

from datetime import date

import pytest

from tabulant.operators.validation import InvalidDataset
from tabulant.plans.ingest import load_declared_csv
from tabulant.plans.preview import preview_csv
from tabulant.sources import csv_lines
from tabulant.sources.csv_lines import infer_dataset
from tests import brute_force, expected_loads
from tests.support import assert_rows, count_shuffles

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def number_lines(*files):
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("guess_records", [1, 1_000])
def test_type_inference_uses_all_rows_regardless_of_sample_size(
    table, monkeypatch, guess_records
):
    value_pairs = [
        *(
            ("1", outlier)
            for outlier in ("2147483647", "2147483648", "9" * 19, "1.5", "G", " 1", "")
        ),
        *(
            ("2024-01-31", outlier)
            for outlier in ("2024-02-29", "2023-02-29", "2024-04-31")
        ),
        *(
            ("2024-01-01 10:00:00", outlier)
            for outlier in ("2024-02-29 23:59:59", "2024-01-01")
        ),
        *(("true", outlier) for outlier in ("FALSE", "1")),
        *(("", outlier) for outlier in ("", "7", "x")),
        ("5000000000", "1"),
    ]
    base_row = [value for value, _ in value_pairs]
    lines = [",".join(f"c{i}" for i in range(len(base_row))), *[",".join(base_row)] * 3]
    for i, (_, outlier) in enumerate(value_pairs):
        lines.append(
            ",".join(
                [
                    *base_row[:i],
                    f'"{outlier}"' if i % 2 else outlier,
                    *base_row[i + 1 :],
                ]
            )
        )
    monkeypatch.setattr(csv_lines, "_GUESS_RECORDS", guess_records)
    types = infer_dataset(table(LINES_SCHEMA, number_lines(lines))).types
    actual = [data_type.removesuffix("_ntz") for data_type in types.values()]
    assert actual == [brute_force.infer_type(values) for values in value_pairs]


def test_ragged_rows_are_parsed_without_shuffle(table):
    header = 'a.b,"x, y",,A.B'
    lines = number_lines(
        [header, '1,"say ""hi"", \\",2024-02-29,', "", "2"],
        [header, '"3","",,0.5,surplus,more', ",,,"],
    )
    typed_df = infer_dataset(table(LINES_SCHEMA, lines)).table()
    assert typed_df.columns == ["a.b", "x, y", "_3", "A.B_4"]
    assert count_shuffles(typed_df) == 0
    first_row = (1, 'say "hi", \\', date(2024, 2, 29), None)
    assert_rows(
        typed_df, [first_row, (2, None, None, None), (3, None, None, 0.5), (None,) * 4]
    )


def test_preview_returns_first_raw_values_in_file_and_line_order(table):
    lines = number_lines(
        ["n,t", "007,", "", '"+8",a'], ["n,t", *(f"{n},b" for n in range(20))]
    )
    preview_df = preview_csv(
        infer_dataset(table(LINES_SCHEMA, lines[::-1]).repartition(3)), count=3
    )
    expected_numeric = ("n", 1, "int", 22, False, ["007", "+8", "0"])
    assert_rows(
        preview_df, [expected_numeric, ("t", 2, "string", 22, True, [None, "a", "b"])]
    )


@pytest.mark.parametrize(
    ("texts", "problem"),
    [
        ([], "empty"),
        (["a,b"], "empty"),
        (["a,b", "1,2"], "too small"),
        (["a"] * 11, "2 columns"),
    ],
)
def test_preview_rejects_dataset_below_minimum_size(table, texts, problem):
    with pytest.raises(InvalidDataset, match=problem):
        preview_csv(infer_dataset(table(LINES_SCHEMA, number_lines(texts))))


def test_declared_load_quarantines_invalid_lines_with_raw_text(spark, table, tmp_path):
    valid_lines = [
        '1,2024-02-29,"a,""b"""',
        '"","",""',
        ",,",
        "+2,, x ",
        ",,#\\",
        f"3,,{'x' * 50_000}",
    ]
    invalid_lines = ["1,", " ", "#", "1,,,", "2147483648,,", " 1,,", "1,2023-02-29,"]
    lines = number_lines(["n,day,note", *valid_lines, "", *invalid_lines, *valid_lines])
    output_dir = str(tmp_path / "loaded")
    loaded_df = load_declared_csv(
        table(LINES_SCHEMA, lines), "n int, day date, note string", output_dir
    )
    assert_rows(
        loaded_df,
        expected_loads.expected_typed_records(lines, ["int", "date", "string"]),
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/status=quarantined")
    assert_rows(
        quarantined_df.select("rejected_text"), [(line,) for line in invalid_lines]
    )
