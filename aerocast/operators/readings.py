"""Operators over raw sub-daily readings.

Raw readings are the largest table. Resent copies share a `reading_id` and always
share the sensor and measurement time, so every copy of a reading lands in the same
(sensor, day) group. The daily operators therefore shuffle once, on (sensor, day),
and remove copies inside that partitioning instead of paying a second shuffle on
`reading_id`. Hashing on the pair also splits a busy sensor across its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.expressions import FAULT_CODE, is_valid_pm25
from aerocast.session import spread_with_input

READING_COLUMNS = ["reading_id", "sensor_id", "measured_at", "received_at", "pm25", "pm10", "humidity", "status"]


def with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", F.to_date("measured_at"))


def valid_readings(readings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid readings, one row per reading id, with their measurement day.

    Copies are removed after hashing on (sensor, day), which the daily aggregates
    that follow reuse without another exchange.
    """
    cols = ["reading_id", "sensor_id", "measured_at", "pm25", *(extra or [])]
    v = with_day(readings.where(is_valid_pm25("pm25")).select(*cols))
    return spread_with_input(v, "sensor_id", "date").dropDuplicates(["sensor_id", "date", "reading_id"])


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Per sensor and day: count, min, max, interpolated quartiles and sample deviation."""
    v = valid_readings(readings)
    q = F.percentile("pm25", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        v.groupBy("sensor_id", "date")
        .agg(
            F.count("pm25").alias("count"),
            F.min("pm25").alias("min"),
            F.max("pm25").alias("max"),
            q.alias("_q"),
            F.stddev_samp("pm25").alias("stdev"),
        )
        .select(
            "sensor_id",
            "date",
            "count",
            "min",
            "max",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
            "stdev",
        )
    )


def daily_series(readings: DataFrame) -> DataFrame:
    """Daily PM2.5 series: per sensor and day with a valid reading, the median reading."""
    return (
        valid_readings(readings)
        .groupBy("sensor_id", "date")
        .agg(F.median("pm25").alias("pm25"))
    )


def approx_daily_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th percentile with a bounded-memory sketch.

    `percentile_approx` keeps a fixed-size summary per group that merges map-side,
    so a very busy sensor-day never has to hold all its readings. With the default
    accuracy the rank error is at most 1/accuracy of the count.
    """
    v = valid_readings(readings)
    return v.groupBy("sensor_id", "date").agg(
        F.count("pm25").alias("n"),
        F.percentile_approx("pm25", F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_p"),
    ).select("sensor_id", "date", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def approx_active_sensors(readings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct reporting sensors per day (HyperLogLog++).

    Copies of a reading carry the same sensor, so no copy removal is needed for a
    distinct count, and the sketch merges map-side with no shuffle of raw rows.
    """
    v = with_day(readings.where(is_valid_pm25("pm25")).select("sensor_id", "measured_at"))
    return v.groupBy("date").agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors"))


def readings_quarantine(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every distinct reading with its copy count and the first rejection reason (null = accepted)."""
    per_id = readings.groupBy("reading_id").agg(
        F.first("sensor_id").alias("sensor_id"),
        F.first("pm25").alias("pm25"),
        F.count(F.lit(1)).alias("copies"),
    )
    known = sensors.select("sensor_id").distinct().withColumn("_known", F.lit(True))
    p = F.col("pm25")
    return (
        per_id.join(known, "sensor_id", "left")
        .select(
            "reading_id",
            "sensor_id",
            F.when(p.isNull() | F.isnan(p), F.lit("null_value"))
            .when(p < 0, F.lit("negative_value"))
            .when(p == F.lit(FAULT_CODE), F.lit("fault_code"))
            .when(F.col("_known").isNull(), F.lit("unknown_sensor"))
            .alias("reason"),
            "copies",
        )
    )


def coverage_summary(readings: DataFrame) -> DataFrame:
    """One row: all rows, valid readings, distinct sensors and days, first and last day.

    The two one-row aggregates are stacked and folded with `max`, which ignores the
    other side's nulls, so no join is needed.
    """
    empty = F.lit(None)
    total = readings.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        empty.cast("bigint").alias("valid_rows"),
        empty.cast("bigint").alias("sensors"),
        empty.cast("bigint").alias("days"),
        empty.cast("date").alias("first_day"),
        empty.cast("date").alias("last_day"),
    )
    stats = valid_readings(readings).agg(
        F.lit(None).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("valid_rows"),
        F.countDistinct("sensor_id").alias("sensors"),
        F.countDistinct("date").alias("days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
    both = total.unionByName(stats)
    return both.agg(*[F.max(c).alias(c) for c in both.columns])


def sensor_outages(readings: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Gaps longer than `min_hours` between consecutive distinct valid measurement times.

    A gap longer than `min_hours` never fits inside a time bucket `min_hours` wide, so it
    always runs from the last time of one bucket to the first time of the next
    non-empty one. Readings collapse to one (first, last) row per sensor and bucket with
    a map-side aggregate, and the window runs over those rows: a busy sensor adds
    readings, not window rows.
    """
    bucket_s = max(1, int(min_hours * 3600))
    times = readings.where(is_valid_pm25("pm25")).select("sensor_id", "measured_at")
    # Zone-less on purpose: in a zone with clock changes a bucket could hide a longer gap.
    epoch = F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("measured_at")) / 1_000_000
    buckets = times.groupBy("sensor_id", F.floor(epoch / bucket_s).alias("_b")).agg(
        F.min("measured_at").alias("first_at"), F.max("measured_at").alias("last_at")
    )
    by_bucket = Window.partitionBy("sensor_id").orderBy("_b")
    gaps = buckets.select(
        "sensor_id", F.col("last_at").alias("gap_start"), F.lead("first_at").over(by_bucket).alias("gap_end")
    ).where(F.col("gap_end").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    return gaps.select("sensor_id", "gap_start", "gap_end", (micros / 3.6e9).alias("hours")).where(
        F.col("hours") > min_hours
    )


def late_arrival_repair(readings: DataFrame, grace_days: int = 2) -> DataFrame:
    """Sensor-days whose median changes once late readings are included.

    On-time readings arrived before the start of day + `grace_days`.
    """
    v = valid_readings(readings, extra=["received_at"])
    cutoff = F.date_add("date", grace_days).cast("timestamp_ntz")
    on_time = F.col("received_at") < cutoff
    agg = v.groupBy("sensor_id", "date").agg(
        F.median(F.when(on_time, F.col("pm25"))).alias("on_time"),
        F.median("pm25").alias("final"),
        F.count_if(~on_time).alias("late_rows"),
    )
    return agg.where(F.col("on_time").isNull() | (F.col("on_time") != F.col("final")))


def recent_known_readings(readings: DataFrame, sensors: DataFrame, as_of: dt.date, days: int = 5) -> DataFrame:
    """Valid readings of the `days` days up to `as_of` from registered sensors."""
    lo = as_of - dt.timedelta(days=days - 1)
    start = dt.datetime.combine(lo, dt.time())
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    recent = readings.where(
        (F.col("measured_at") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("measured_at") < F.lit(end).cast("timestamp_ntz"))
    )
    v = valid_readings(recent)
    return v.join(sensors.select("sensor_id"), "sensor_id", "left_semi").select(
        "reading_id", "sensor_id", "measured_at", "pm25"
    )


def sensors_due_refresh(sensors: DataFrame, readings: DataFrame, now: dt.datetime, minutes: int = 60) -> DataFrame:
    """Registered sensors never seen or whose last arrival is at least `minutes` old."""
    last = readings.groupBy("sensor_id").agg(F.max("received_at").alias("last_received"))
    due_before = F.lit(now - dt.timedelta(minutes=minutes)).cast("timestamp_ntz")
    return (
        sensors.select("sensor_id")
        .join(last, "sensor_id", "left")
        .where(F.col("last_received").isNull() | (F.col("last_received") <= due_before))
    )


def rows_after_high_water(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Valid readings received from `cutoff` on, strictly after the sensor's high-water mark.

    The mark is the latest measurement time of valid readings received before the
    cutoff; the per-sensor mark table is one row per sensor.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    # Copies share their arrival time and cannot change a maximum, so only new rows are cleared of them.
    before = readings.where(is_valid_pm25("pm25") & (F.col("received_at") < c))
    marks = before.groupBy("sensor_id").agg(F.max("measured_at").alias("_mark"))
    new = valid_readings(readings.where(F.col("received_at") >= c))
    return (
        new.join(marks, "sensor_id", "left")
        .where(F.col("_mark").isNull() | (F.col("measured_at") > F.col("_mark")))
        .select("reading_id", "sensor_id", "measured_at", "pm25")
    )


def new_sensors(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Registered sensors with no row at all in the readings table."""
    return sensors.select("sensor_id", "file_name").join(
        readings.select("sensor_id").distinct(), "sensor_id", "left_anti"
    )
