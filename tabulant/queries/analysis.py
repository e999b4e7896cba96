"""End-to-end analysis pipeline, from raw files to trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulant.plans.guided import AnalysisOptions, analyze
from tabulant.queries.datasets import read_homes
from tabulant.sources.csv_lines import LINE_KEY
from tabulant.sources.tables import table_path
from tabulant.workspace import new_folder

HOME_ANALYSIS_OPTIONS = AnalysisOptions(
    "price", ("area_m2", "rooms", "built_year"), order_by=LINE_KEY
)


def guided_analysis(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Analyze the home listings in two runs: stop after statistics, then resume to fit the models.

    Returns one row per stage with its status, the rows used and any model score. The second run
    reuses the saved results and skips completed stages, so each stage executes once.
    """

    def load_homes() -> DataFrame:
        return read_homes(spark, data_dir).table(keep=LINE_KEY)

    folder = folder or new_folder(spark, "guided")
    source_path = table_path(data_dir, "homes_csv")
    analyze(
        spark,
        source_path,
        HOME_ANALYSIS_OPTIONS,
        folder,
        stop_after="statistics",
        load=load_homes,
    )
    return analyze(spark, source_path, HOME_ANALYSIS_OPTIONS, folder, load=load_homes)
