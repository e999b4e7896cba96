"""Test the streaming queries that have no SQL equivalent, using the sample tables."""

from collections import defaultdict

from tabulant.queries import streams
from tabulant.queries.datasets import TRIP_FEATURES
from tests import brute_force, expected_loads
from tests.support import assert_rows


def test_stream_file_ingest(spark, data_dir, duck):
    files = duck.sql("SELECT file_id, body FROM ledger_txt").fetchall()
    amounts_by_key = defaultdict(list)
    for *_, day, account, amount, _ in expected_loads.expected_ledger_records(files):
        amounts_by_key[account, day and day.year, day and day.month].append(amount)
    expected = [
        (
            *key,
            len(amounts),
            len(amounts) - amounts.count(None),
            round(sum(filter(None, amounts), 0.0), 2),
        )
        for key, amounts in amounts_by_key.items()
    ]
    assert_rows(streams.stream_file_ingest(spark, data_dir), expected)


def test_stream_scoring_errors(spark, data_dir, duck):
    columns = ("year(received_at)", "month(received_at)", *TRIP_FEATURES, "fare")
    rides = brute_force.finite_matrix(duck, "rides", columns)
    train_rides = rides[rides[:, 0] < 2023]
    stream_rides = rides[rides[:, 0] >= 2023]
    coefficients, intercept = brute_force.fit_elastic_net(
        train_rides[:, 2:-1], train_rides[:, -1]
    )
    expected = []
    for year, month in {(int(year), int(month)) for year, month in stream_rides[:, :2]}:
        rows = stream_rides[
            (stream_rides[:, 0] == year) & (stream_rides[:, 1] == month)
        ]
        predictions = rows[:, 2:-1] @ coefficients + intercept
        rmse, mae, _ = brute_force.errors(predictions, rows[:, -1])
        expected.append((year, month, len(rows), predictions.mean(), rmse, mae))
    assert_rows(
        streams.stream_scoring_errors(spark, data_dir), expected, tolerance=1e-4
    )
