"""Verify the loaders against Python's parsers on all sample files."""

from tabulant.queries import loading
from tests import brute_force, expected_loads
from tests.support import assert_rows

HOME_TYPES = (
    "bigint string string double int int double int boolean date timestamp double string string"
).split()


def test_upload_intake(spark, data_dir, duck):
    expected = expected_loads.expected_upload_intake(
        duck.sql("FROM uploads").fetchall()
    )
    assert_rows(loading.upload_intake(spark, data_dir), expected)


def test_upload_preview(spark, data_dir, duck):
    expected = expected_loads.expected_upload_previews(
        duck.sql("FROM uploads").fetchall()
    )
    assert_rows(loading.upload_preview(spark, data_dir), expected)


def test_upload_column_profile(spark, data_dir, duck):
    uploads = duck.sql("FROM uploads WHERE file_name ILIKE '%.csv'").fetchall()
    expected = expected_loads.expected_upload_profiles(uploads)
    assert_rows(loading.upload_column_profile(spark, data_dir), expected)


def test_dataset_preview(spark, data_dir, duck):
    expected = [
        (
            name,
            position,
            brute_force.infer_type(values),
            len(values),
            None in values,
            values[:10],
        )
        for position, (name, values) in enumerate(
            brute_force.read_home_listing_fields(duck).items(), start=1
        )
    ]
    assert_rows(loading.dataset_preview(spark, data_dir), expected)


def test_csv_declared_load(spark, data_dir, duck):
    expected = expected_loads.expected_typed_records(
        duck.sql("FROM homes_csv").fetchall(), HOME_TYPES
    )
    assert_rows(loading.csv_declared_load(spark, data_dir), expected)


def test_json_load(spark, data_dir, duck):
    files = duck.sql("SELECT file_id, body FROM weather_json").fetchall()
    assert_rows(
        loading.json_load(spark, data_dir),
        expected_loads.expected_weather_records(files),
    )


def test_json_schema_inference(spark, data_dir, duck):
    files = duck.sql("SELECT file_id, body FROM weather_json").fetchall()
    assert_rows(
        loading.json_schema_inference(spark, data_dir),
        expected_loads.expected_json_fields(files),
    )


def test_delimited_text_load(spark, data_dir, duck):
    files = duck.sql("SELECT file_id, body FROM ledger_txt").fetchall()
    assert_rows(
        loading.delimited_text_load(spark, data_dir),
        expected_loads.expected_ledger_records(files),
    )


def test_json_table_load(spark, data_dir, duck):
    files = duck.sql(
        "SELECT file_id, body FROM repair_files WHERE file_name ILIKE '%.json'"
    )
    expected = expected_loads.expected_json_cells(files.fetchall())
    assert_rows(loading.json_table_load(spark, data_dir), expected)
