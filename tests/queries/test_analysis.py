"""Test the guided analysis query on the sample tables."""

import numpy as np

from tabulant.queries.analysis import HOME_ANALYSIS_OPTIONS, guided_analysis
from tests import brute_force


def test_guided_analysis(spark, data_dir, duck):
    raw_columns = brute_force.read_home_listing_fields(duck)
    features = HOME_ANALYSIS_OPTIONS.features

    def count_complete_rows(*names):
        columns = [
            [brute_force.parse_field(text, "double") for text in raw_columns[name]]
            for name in names
        ]
        return np.isfinite(np.array(columns, dtype=float)).all(axis=0).sum()

    row_counts = [
        *[len(raw_columns["price"])] * 3,
        count_complete_rows(*features, "price"),
        count_complete_rows(*features),
    ]
    stages = sorted(guided_analysis(spark, data_dir).collect())
    assert [row[2:5] for row in stages] == [
        ("done", row_count, 1) for row_count in row_counts
    ]
    assert [row.score for row in stages[:3]] == [None] * 3
    assert all(0 < row.score <= 1 for row in stages[3:])
