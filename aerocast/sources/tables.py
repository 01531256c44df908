"""Access to the landed tables by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.session import join_path

# Landed tables of a sensor network and what each holds.
TABLES = {
    "sensor_sites": "one row per registered sensor with its station-file header lines and coordinates",
    "station_readings": "raw sub-daily readings as they arrived",
    "station_history": "daily station-file data lines as text",
    "weather_days": "daily weather per sensor as fetched, with revisions",
    "weather_blocks": "weather history blocks of parallel arrays",
    "feed_payloads": "landed station-feed and weather-feed responses",
    "stored_forecasts": "forecasts as past daily runs issued them, repeated runs included",
    "model_registry": "test metrics of every registered model version per sensor",
    "place_names": "gazetteer of place names and coordinates",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; projections and filters push down to the scan."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def date_range(table: DataFrame, first: dt.date | None, last: dt.date, column: str = "date") -> DataFrame:
    """Rows of `table` from `first`, or from its start, to `last`, both included.

    `column` is a date or a timestamp without zone. The bounds are plain comparisons, so the scan skips
    row groups beyond them, and whole folders where the table is partitioned by month.
    """
    kind = dict(table.dtypes)[column]
    rows = table.where(F.col(column) < F.lit(last + dt.timedelta(days=1)).cast(kind))
    rows = rows if first is None else rows.where(F.col(column) >= F.lit(first).cast(kind))
    if "month" in table.columns:
        rows = rows.where(F.col("month") <= F.lit(last))
        rows = rows if first is None else rows.where(F.col("month") >= F.lit(first.replace(day=1)))
    return rows
