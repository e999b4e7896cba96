"""Column groups, explicit schemas and I/O helpers for the service's datasets."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabulant.sources.csv_lines import CsvDataset, infer_dataset
from tabulant.sources.results import ResultStore
from tabulant.sources.tables import read_table
from tabulant.workspace import new_folder

RIDE_MEASURES = (
    "distance_km",
    "duration_min",
    "quoted_min",
    "climb_m",
    "passengers",
    "surge",
    "temperature_c",
    "odometer_m",
    "rating",
    "tariff_no",
    "tolls",
    "tip",
    "fare",
)
TRIP_FEATURES = ("distance_km", "duration_min", "climb_m")
BOARD_PROBES = tuple(f"m{i:03d}" for i in range(1, 121))

HOMES_SCHEMA = """home_id bigint, district string, style string, area_m2 double, rooms int,
                  built_year int, centre_km double, storey int, has_lift boolean, listed_on date,
                  updated_at timestamp_ntz, price double, perks string, blurb string"""
WEATHER_SCHEMA = """station string, observed_on date, temp_c double, rain_mm double,
                    wind struct<speed: double, heading: string>, flags array<string>"""
LEDGER_SCHEMA = "booked_on date, account string, amount double, memo string"


def read_homes(spark: SparkSession, data_dir: str) -> CsvDataset:
    """Read all home listing files as one CSV dataset with an inferred schema."""
    return infer_dataset(read_table(spark, data_dir, "homes_csv"))


def results_store(spark: SparkSession, folder: str | None) -> ResultStore:
    """Return a result store at ``folder``, defaulting to a new folder in the shared workspace."""
    return ResultStore(spark, folder or new_folder(spark, "results"))
