"""Streaming jobs that keep the keyed tables current as readings and weather arrive.

Every job reads its source with `readStream`, keeps its progress in a checkpoint
folder and can stop and restart at any point:

* `stream_dedup_readings` drops resent copies with `dropDuplicatesWithinWatermark`
  and appends to a day-partitioned Parquet table through the file sink, whose commit
  log makes the output exactly-once across restarts.
* `stream_hourly_windows` keeps hourly event-time aggregates in streaming state and
  upserts every updated window into a keyed table.
* `stream_weather_upsert` merges each micro-batch into the keyed weather table with
  a newest-fetch-wins rule, so a replayed batch changes nothing.
* `stream_features` appends new valid readings to a raw table, recomputes the daily
  medians of the sensor-days a batch touched and the lags and rolling means of the
  rows after them, and upserts both. Every step is a recomputation from stored
  tables, so replaying a batch after a failure gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.expressions import is_valid_pm25
from aerocast.operators import features as FE
from aerocast.operators import quality as Q
from aerocast.session import join_path, spread_with_input
from aerocast.sources.feeds import WEATHER_MEASURES
from aerocast.sources.sinks import by_folder, keyed_upsert, read_if_exists

def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table stored as a folder, or as one file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _result(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The table that a stream keeps, with these columns; without rows if nothing has arrived yet."""
    empty = spark.createDataFrame([], columns)
    stored = read_if_exists(spark, path)
    return empty if stored is None else stored.select(*empty.columns)


def _append_new(batch: DataFrame, path: str, day: str, days: list | None = None) -> list:
    """Append the readings of a batch that the table at `path` lacks; returns the days of the batch.

    Copies of a reading share its day, so only stored rows of the batch's days are compared. A batch
    that runs again after a stop finds its rows stored and adds nothing. A caller that knows the days
    passes them as `days`, which saves reading the batch for them.
    """
    if days is None:
        days = [r[0] for r in batch.select(day).distinct().collect()]
    new = spread_with_input(batch, "reading_id").dropDuplicates(["reading_id"])
    stored = read_if_exists(batch.sparkSession, path)
    if stored is not None:
        new = new.join(stored.where(F.col(day).isin(days)).select("reading_id"), "reading_id", "left_anti").select(*batch.columns)
    # Not cached: a write to a path re-caches every cached plan that reads it, which would re-run the
    # anti-join above against this batch's own rows.
    if days:
        by_folder(new, day).write.mode("append").partitionBy(day).parquet(path)
    return days


def stream_dedup_readings(readings: DataFrame, out_dir: str) -> DataFrame:
    """Append each distinct reading once to `out_dir/readings`, partitioned by measurement day,
    however late it comes."""
    table = join_path(out_dir, "readings")

    def append(batch: DataFrame, batch_id: int) -> None:
        _append_new(batch.withColumn("day", F.to_date("measured_at")), table, "day")

    _run(readings.writeStream.foreachBatch(append), join_path(out_dir, "_checkpoint"))
    columns = ", ".join(f"{name} {kind}" for name, kind in [*readings.dtypes, ("day", "date")])
    return _result(readings.sparkSession, table, columns)


def stream_hourly_windows(readings: DataFrame, out_dir: str) -> DataFrame:
    """Hourly (n, mean, max) of valid readings per sensor; any late reading updates its window."""
    raw_path, table = join_path(out_dir, "valid_readings"), join_path(out_dir, "hourly")
    key = ["sensor_id", "window_start"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_valid_pm25("pm25")).select(
            "reading_id", "sensor_id", "pm25", F.date_trunc("hour", "measured_at").cast("timestamp_ntz").alias("window_start"),
            F.to_date("measured_at").alias("date"),
        )
        if days := _append_new(valid, raw_path, "date"):
            # The whole batch names the touched hours, so a batch that runs again repairs them all.
            stored = batch.sparkSession.read.parquet(raw_path).where(F.col("date").isin(days))
            hours = spread_with_input(stored, *key).join(valid.select(*key).distinct(), key, "left_semi").groupBy(*key, "date").agg(
                F.count(F.lit(1)).alias("n"), F.avg("pm25").alias("mean_pm25"), F.max("pm25").alias("max_pm25")
            )
            keyed_upsert(hours, table, key)

    _run(readings.writeStream.foreachBatch(upsert), join_path(out_dir, "_checkpoint"))
    columns = "sensor_id bigint, window_start timestamp_ntz, n bigint, mean_pm25 double, max_pm25 double"
    return _result(readings.sparkSession, table, columns)


def stream_weather_upsert(weather: DataFrame, out_dir: str) -> DataFrame:
    """Merge weather rows into the keyed table; the newest fetch of a key wins in any order."""
    table = join_path(out_dir, "weather")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_upsert(batch.select("sensor_id", "date", *WEATHER_MEASURES, "fetched_at"), table, ["sensor_id", "date"],
                     prefer=Q.TIE_ORDER)

    _run(weather.writeStream.foreachBatch(upsert), join_path(out_dir, "_checkpoint"))
    measures = "".join(f"{m} double, " for m in WEATHER_MEASURES)
    return _result(weather.sparkSession, table, f"sensor_id bigint, date date, {measures}fetched_at timestamp_ntz")


def stream_features(readings: DataFrame, out_dir: str) -> DataFrame:
    """Daily values, row lags and rolling means kept current from a stream of raw readings."""
    raw_path, series_path, feat_path = (join_path(out_dir, n) for n in ("valid_readings", "series", "features"))
    spark = readings.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_valid_pm25("pm25")).select(
            "reading_id", "sensor_id", "measured_at", "pm25", F.to_date("measured_at").alias("date")
        )
        # The whole batch names the touched days, so a batch that runs again repairs them all. Stored, like
        # the daily rows below, because several steps read them: each would start again from the readings.
        touched = valid.select("sensor_id", "date").distinct().checkpoint(eager=True)
        days = _append_new(valid, raw_path, "date", [r[0] for r in touched.select("date").distinct().collect()])
        if not days:
            return
        raw = spark.read.parquet(raw_path).where(F.col("date").isin(days))
        medians = raw.join(touched, ["sensor_id", "date"], "left_semi").groupBy("sensor_id", "date").agg(
            F.median("pm25").alias("pm25")
        )
        keyed_upsert(medians.checkpoint(eager=True), series_path, ["sensor_id", "date"])
        first = touched.groupBy("sensor_id").agg(F.min("date").alias("_from"))
        series = spark.read.parquet(series_path).select("sensor_id", "date", "pm25").join(first, "sensor_id")
        changed = FE.lag_and_rolling(series).where(F.col("date") >= F.col("_from")).drop("_from")
        keyed_upsert(changed.checkpoint(eager=True), feat_path, ["sensor_id", "date"])

    _run(readings.writeStream.foreachBatch(process), join_path(out_dir, "_checkpoint"))
    values = ["pm25", "pm25_lag_1d", "pm25_lag_2d", "pm25_lag_3d", "pm25_rolling_3d"]
    return _result(spark, feat_path, "sensor_id bigint, date date, " + ", ".join(f"{v} double" for v in values))
