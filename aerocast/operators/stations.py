"""Operators over station-file history: cleaning, rejects, sensor attributes and gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.expressions import parse_decimal, parse_integer, parse_station_date, trimmed
from aerocast.sources.station_files import CSV_FIELDS, parsed_lines, station_csv_scan, station_header_parse


def line_rejects(history: DataFrame) -> DataFrame:
    """Every station-file line with the first reason it is rejected, or null when accepted.

    Reasons in order: bad_date, bad_median, negative_median, duplicate_day (an earlier
    line of the same file has the same date).
    """
    lines = parsed_lines(history)
    first_line = lines.where(F.col("date").isNotNull()).groupBy("file_name", "date").agg(
        F.min("line_no").alias("_first")
    )
    return (
        lines.join(first_line, ["file_name", "date"], "left")
        .select(
            "file_name",
            "line_no",
            F.when(F.col("date").isNull(), F.lit("bad_date"))
            .when(F.col("median").isNull(), F.lit("bad_median"))
            .when(F.col("median") < 0, F.lit("negative_median"))
            .when(F.col("line_no") > F.col("_first"), F.lit("duplicate_day"))
            .alias("reason"),
        )
    )


def dedup_keep_first(history: DataFrame) -> DataFrame:
    """One line per sensor and date, the lowest line number, its median as pm25.

    Uses a mergeable `min(struct)` so duplicates collapse map-side before the shuffle.
    """
    lines = parsed_lines(history).where(F.col("date").isNotNull())
    first = lines.groupBy("sensor_id", "date").agg(F.min(F.struct("line_no", "median")).alias("_f"))
    return first.select("sensor_id", "date", F.col("_f.line_no").alias("line_no"), F.col("_f.median").alias("pm25"))


def clean_readings(history: DataFrame, sites: DataFrame) -> DataFrame:
    """Parsed daily lines with location attributes; sensors with a rejected location are dropped."""
    rows = station_csv_scan(history).select("sensor_id", "line_no", "date", F.col("median").alias("pm25"))
    header = station_header_parse(sites)
    attrs = header.join(sites.select("sensor_id", "latitude", "longitude"), "sensor_id")
    return (
        rows.join(attrs, "sensor_id", "left")
        .where(F.col("status").isNull() | (F.col("status") == "ok"))
        .select("sensor_id", "line_no", "date", "pm25", "street", "city", "country", "latitude", "longitude")
    )


def sensor_dimension(history: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per sensor with a dated line: its first date, parsed location and coordinates."""
    first = (
        parsed_lines(history)
        .where(F.col("date").isNotNull())
        .groupBy("sensor_id")
        .agg(F.min("date").alias("first_date"))
    )
    header = station_header_parse(sites).select("sensor_id", "street", "city", "country")
    coords = sites.select("sensor_id", "latitude", "longitude")
    return first.join(header, "sensor_id", "left").join(coords, "sensor_id", "left").select(
        "sensor_id", "first_date", "street", "city", "country", "latitude", "longitude"
    )


def place_candidates(header: DataFrame) -> DataFrame:
    """Gazetteer names to try for each accepted location, most specific first (pos 0..3)."""
    s, c, k = F.col("street"), F.col("city"), F.col("country")
    has_s = s.isNotNull() & (s != "")
    has_c = c.isNotNull() & (c != "")
    names = F.array(
        F.when(has_s & has_c, F.concat_ws(", ", s, c, k)),
        F.when(has_c, F.concat_ws(", ", c, k)),
        F.when(has_s, F.concat_ws(", ", s, k)),
        k,
    )
    return header.select("sensor_id", F.posexplode(names).alias("pos", "name")).where(F.col("name").isNotNull())


def geocode_fallback(sites: DataFrame, places: DataFrame) -> DataFrame:
    """Coordinates from the gazetteer for sensors without them, first matching candidate wins."""
    header = station_header_parse(sites).where(F.col("status") == "ok")
    missing = sites.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select("sensor_id")
    todo = header.join(missing, "sensor_id", "left_semi")
    hits = (
        place_candidates(todo)
        .join(places.select("name", "latitude", "longitude"), "name")
        .groupBy("sensor_id")
        .agg(F.min(F.struct("pos", "name", "latitude", "longitude")).alias("_h"))
    )
    return todo.select("sensor_id").join(hits, "sensor_id", "left").select(
        "sensor_id",
        F.col("_h.name").alias("matched_name"),
        F.col("_h.latitude").alias("latitude"),
        F.col("_h.longitude").alias("longitude"),
    )


def located_sensors(sites: DataFrame, places: DataFrame) -> DataFrame:
    """Every sensor with coordinates, its own or else those of its place name, with street and city."""
    own = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    found = geocode_fallback(sites, places).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    coords = [d.select("sensor_id", "latitude", "longitude") for d in (own, found)]
    return coords[0].unionByName(coords[1]).join(station_header_parse(sites).select("sensor_id", "street", "city"), "sensor_id", "left")


def weather_backfill_ranges(history: DataFrame, days: int = 1095) -> DataFrame:
    """Per sensor, [last - days + 1, last] cut into pieces at each first of month."""
    last = station_csv_scan(history).groupBy("sensor_id").agg(F.max("date").alias("_last"))
    start = F.date_sub("_last", days - 1)
    months = last.select(
        "sensor_id",
        "_last",
        start.alias("_start"),
        F.explode(F.sequence(F.trunc(start, "month"), F.trunc("_last", "month"), F.expr("interval 1 month"))).alias("_m"),
    )
    return months.select(
        "sensor_id",
        F.greatest("_m", "_start").alias("start_date"),
        F.least(F.date_sub(F.add_months("_m", 1), 1), "_last").alias("end_date"),
    )


def stored_days(history: DataFrame) -> DataFrame:
    """(sensor_id, date) of lines with a parseable date and a numeric median."""
    return station_csv_scan(history).select("sensor_id", "date")


def _window_dates(spark, as_of: dt.date, days: int) -> DataFrame:
    start = as_of - dt.timedelta(days=days - 1)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def missing_dates(history: DataFrame, as_of: dt.date, days: int = 8) -> DataFrame:
    """Each date of the `days` up to `as_of`, present when any sensor has a stored line on it."""
    lo = as_of - dt.timedelta(days=days - 1)
    present = (
        stored_days(history)
        .where(F.col("date").between(F.lit(lo), F.lit(as_of)))
        .select("date")
        .distinct()
        .withColumn("present", F.lit(True))
    )
    window = _window_dates(history.sparkSession, as_of, days)
    return window.join(present, "date", "left").select("date", F.coalesce("present", F.lit(False)).alias("present"))


def dates_to_fetch(history: DataFrame, as_of: dt.date, days: int = 8, buffer: int = 3) -> DataFrame:
    """Missing dates (insert = true) plus absent buffer days before the earliest one (insert = false)."""
    missing = missing_dates(history, as_of, days).where(~F.col("present")).select("date")
    first = missing.agg(F.min("date").alias("_first"))
    buffer_days = first.where(F.col("_first").isNotNull()).select(
        F.explode(F.sequence(F.date_sub("_first", buffer), F.date_sub("_first", 1))).alias("date")
    )
    lo = as_of - dt.timedelta(days=days - 1 + buffer)
    stored = stored_days(history).where(F.col("date") >= F.lit(lo)).select("date").distinct()
    absent_buffer = buffer_days.join(stored, "date", "left_anti")
    return missing.withColumn("insert", F.lit(True)).unionByName(absent_buffer.withColumn("insert", F.lit(False)))


def missing_sensor_days(sites: DataFrame, history: DataFrame, as_of: dt.date, days: int = 8,
                        weather_days: int = 7) -> DataFrame:
    """Registered sensor-days of the recent window without a stored line, with the weather range to request."""
    start = as_of - dt.timedelta(days=days - 1)
    wanted = sites.select(
        "sensor_id", F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("date")
    )
    have = stored_days(history).where(F.col("date").between(F.lit(start), F.lit(as_of)))
    return wanted.join(have, ["sensor_id", "date"], "left_anti").select(
        "sensor_id", "date", F.col("date").alias("weather_start"), F.date_add("date", weather_days - 1).alias("weather_end")
    )


def type_check_report(history: DataFrame) -> DataFrame:
    """Per text column: non-empty values and how many do not parse as the declared type."""
    parsers = {"date": parse_station_date, "count": parse_integer}
    aggs = []
    for c in CSV_FIELDS:
        t = trimmed(c)
        filled = t.isNotNull() & (t != "")
        parse = parsers.get(c, parse_decimal)
        aggs.append(F.count_if(filled).alias(f"{c}__checked"))
        aggs.append(F.count_if(filled & parse(c).isNull()).alias(f"{c}__bad"))
    agg = history.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__checked`, `{c}__bad`" for c in CSV_FIELDS)
    return agg.selectExpr(f"stack({len(CSV_FIELDS)}, {stack}) as (column, checked, bad)").select(
        "column", "checked", "bad", (F.col("bad") == 0).alias("success")
    )


def ingest_status(sites: DataFrame, history: DataFrame, places: DataFrame) -> DataFrame:
    """Per registered sensor: loaded, or failed with bad_location, no_coordinates or no_rows."""
    header = station_header_parse(sites).select("sensor_id", "status")
    geo = geocode_fallback(sites, places).select("sensor_id", F.col("latitude").alias("g_lat"), F.col("longitude").alias("g_lon"))
    has_rows = station_csv_scan(history).select("sensor_id").distinct().withColumn("_rows", F.lit(True))
    s = (
        sites.select("sensor_id", "latitude", "longitude")
        .join(header, "sensor_id", "left")
        .join(geo, "sensor_id", "left")
        .join(has_rows, "sensor_id", "left")
    )
    located = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) | (
        F.col("g_lat").isNotNull() & F.col("g_lon").isNotNull()
    )
    reason = (
        F.when(F.col("status") != "ok", F.lit("bad_location"))
        .when(~located, F.lit("no_coordinates"))
        .when(F.col("_rows").isNull(), F.lit("no_rows"))
    )
    return s.select(
        "sensor_id",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"),
    )


def ingest_outcomes(sites: DataFrame, history: DataFrame, places: DataFrame) -> DataFrame:
    """Sensor counts per backfill status and reason."""
    return ingest_status(sites, history, places).groupBy("status", "reason").agg(F.count(F.lit(1)).alias("sensors"))
