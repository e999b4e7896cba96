"""The time series job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabulant.operators.series import DEFAULT_PERIOD, sort_by_period, roll_up
from tabulant.plans.outcome import JobResult, Stopwatch
from tabulant.sources.results import ResultStore
from tabulant.workspace import materialize


def run_time_series(
    df: DataFrame,
    store: ResultStore,
    date_column: str,
    value_column: str,
    period: str = DEFAULT_PERIOD,
) -> JobResult:
    """Aggregate ``value_column`` into a ``daily``, ``monthly`` or ``yearly`` series and save it."""
    stopwatch = Stopwatch()
    series_df = materialize(
        sort_by_period(roll_up(df, date_column, value_column, period), period)
    )
    first_row = series_df.first()
    summary = {
        "date_column": date_column,
        "value_column": value_column,
        "period": period,
        "num_periods": first_row.num_periods if first_row else 0,
        "elapsed_seconds": stopwatch.seconds(),
    }
    result_name = store.save_tables(
        f"time_series_{value_column}", summary, {"series": series_df}
    )
    return JobResult(series_df, summary, result_name)
