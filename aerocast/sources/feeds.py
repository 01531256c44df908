"""Landed feed responses: station-feed readings and weather-feed forecasts.

Payloads are parsed once into a VARIANT with `try_parse_json`, which yields null for
truncated or otherwise invalid JSON instead of failing the task; typed fields are
then pulled out with `try_variant_get`, and `schema_of_variant` tells objects from
strings and numbers from numeric text. All of this runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.expressions import parse_wall_clock

UNKNOWN_STATION = "Unknown station"
WEATHER_MEASURES = ["temperature_2m_mean", "precipitation_sum", "wind_speed_10m_max", "wind_direction_10m_dominant"]
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def station_responses(payloads: DataFrame) -> DataFrame:
    """Station-feed payloads with the fields every station operator needs."""
    rows = payloads.where(F.col("feed") == "station")
    v = F.try_parse_json("payload")
    parsed = rows.select("payload_id", "sensor_id", "day", "attempt", "url", v.alias("_v"))
    v = F.col("_v")
    data_kind = _kind(v, "$.data")
    pm_kind = _kind(v, "$.data.iaqi.pm25.v")
    geo_kind = _kind(v, "$.data.city.geo")
    geo = F.try_variant_get(v, "$.data.city.geo", "array<double>")
    return parsed.select(
        "payload_id",
        "sensor_id",
        "day",
        "attempt",
        "url",
        v.isNotNull().alias("valid_json"),
        F.try_variant_get(v, "$.status", "string").alias("status_text"),
        data_kind.startswith("OBJECT").alias("data_is_object"),
        (data_kind.startswith("STRING") & (F.try_variant_get(v, "$.data", "string") == UNKNOWN_STATION)).alias(
            "unknown_station"
        ),
        F.try_variant_get(v, "$.data.iaqi.pm25.v", "double").alias("pm25_value"),
        F.coalesce(pm_kind.rlike(_NUMBER_TYPE), F.lit(False)).alias("pm25_is_number"),
        F.try_variant_get(v, "$.data.time.s", "string").alias("time_text"),
        F.when(
            F.coalesce(geo_kind.rlike(r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit(False))
            & (F.size(geo) == 2)
            & geo[0].isNotNull()
            & geo[1].isNotNull(),
            geo,
        ).alias("geo"),
    )


def _is_ok() -> Column:
    return F.coalesce((F.col("status_text") == "ok") & F.col("data_is_object"), F.lit(False))


def feed_readings(payloads: DataFrame) -> DataFrame:
    """Per sensor-day: the first response that knows the station, with its PM2.5 value.

    The chosen response is the lowest attempt with valid JSON whose data is not
    'Unknown station'. status is 'ok' (object data, status ok), 'failed', or
    'unknown_station' when no response qualifies.
    """
    r = station_responses(payloads)
    usable = F.col("valid_json") & ~F.coalesce(F.col("unknown_station"), F.lit(False))
    ok = _is_ok()
    chosen = r.groupBy("sensor_id", "day").agg(
        F.min(F.when(usable, F.struct("attempt", ok.alias("ok"), F.col("pm25_value").alias("pm25")))).alias("_c")
    )
    status = F.when(F.col("_c").isNull(), F.lit("unknown_station")).when(F.col("_c.ok"), F.lit("ok")).otherwise(
        F.lit("failed")
    )
    return chosen.select(
        "sensor_id",
        "day",
        F.col("_c.attempt").alias("attempt"),
        status.alias("status"),
        F.when(F.col("_c.ok"), F.col("_c.pm25")).alias("pm25"),
    )


def feed_ingest(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted timed readings per sensor-day, and the rejected sensor-days with a reason.

    Accepted: the chosen response (as `feed_readings`) has status ok, object data and a
    numeric PM2.5 value. Rejects: 'unknown_station' / 'bad_json' when nothing is
    chosen (some response said unknown station / none parsed), 'bad_status' when
    status or data is wrong, 'no_pm25' when the value is missing or not a number.
    """
    r = station_responses(payloads)
    usable = F.col("valid_json") & ~F.coalesce(F.col("unknown_station"), F.lit(False))
    picked = r.groupBy("sensor_id", "day").agg(
        F.min(
            F.when(
                usable,
                F.struct(
                    "attempt",
                    _is_ok().alias("ok"),
                    "pm25_is_number",
                    F.col("pm25_value").alias("pm25"),
                    "time_text",
                ),
            )
        ).alias("_c"),
        F.max(F.coalesce(F.col("unknown_station"), F.lit(False))).alias("_said_unknown"),
    )
    reason = (
        F.when(F.col("_c").isNull() & F.col("_said_unknown"), F.lit("unknown_station"))
        .when(F.col("_c").isNull(), F.lit("bad_json"))
        .when(~F.col("_c.ok"), F.lit("bad_status"))
        .when(~F.col("_c.pm25_is_number"), F.lit("no_pm25"))
    )
    classified = picked.select("sensor_id", "day", F.col("_c.attempt").alias("attempt"), reason.alias("reason"), "_c")
    accepted = classified.where(F.col("reason").isNull()).select(
        "sensor_id",
        "day",
        "attempt",
        parse_wall_clock(F.col("_c.time_text")).alias("measured_at"),
        F.col("_c.pm25").alias("pm25"),
    )
    rejected = classified.where(F.col("reason").isNotNull()).select("sensor_id", "day", "attempt", "reason")
    return accepted, rejected


def feed_daily_values(accepted: DataFrame) -> DataFrame:
    """(sensor_id, date, pm25): daily values from accepted feed readings (`feed_ingest`).

    A reading belongs to the day of its own measurement time; only a reading without
    one falls back to the day it was requested. A stale reading therefore lands on its
    true day instead of filling the request day. Several readings of one sensor-day
    give their median, as station files report daily medians.
    """
    day = F.coalesce(F.to_date("measured_at"), F.col("day"))
    return (
        accepted.where(F.col("pm25").isNotNull() & ~F.isnan("pm25") & (F.col("pm25") >= 0))
        .select("sensor_id", day.alias("date"), "measured_at", "pm25")
        .distinct()
        .groupBy("sensor_id", "date")
        .agg(F.median("pm25").alias("pm25"))
    )


def timed_readings(payloads: DataFrame) -> DataFrame:
    """Every usable station-feed reading with its wall-clock measurement time."""
    r = station_responses(payloads)
    return r.where(_is_ok() & F.col("pm25_is_number")).select(
        "payload_id", "sensor_id", parse_wall_clock("time_text").alias("measured_at"), F.col("pm25_value").alias("pm25")
    )


def feed_timed_readings(payloads: DataFrame, marks: DataFrame) -> DataFrame:
    """Feed readings strictly newer than each sensor's high-water mark (sensor_id, mark).

    Equal (sensor, time, value) rows from several payloads collapse to one.
    """
    t = timed_readings(payloads).where(F.col("measured_at").isNotNull())
    return (
        t.join(marks.select("sensor_id", "mark"), "sensor_id", "left")
        .where(F.col("mark").isNull() | (F.col("measured_at") > F.col("mark")))
        .select("sensor_id", "measured_at", "pm25")
        .distinct()
    )


def feed_resolution(payloads: DataFrame) -> DataFrame:
    """Per sensor, the first candidate URL whose response carries coordinates, else a reason."""
    r = station_responses(payloads)
    valid = F.col("valid_json") & _is_ok() & F.col("geo").isNotNull()
    per = r.groupBy("sensor_id").agg(
        F.min(F.when(valid, F.struct("attempt", "day", "url", "geo"))).alias("_b"),
        F.min(F.coalesce(F.col("unknown_station"), F.lit(False))).alias("_all_unknown"),
    )
    return per.select(
        "sensor_id",
        F.col("_b.url").alias("feed_url"),
        F.col("_b.geo")[0].alias("latitude"),
        F.col("_b.geo")[1].alias("longitude"),
        F.when(F.col("_b").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_all_unknown"), F.lit("unknown_station"))
        .otherwise(F.lit("no_geo"))
        .alias("reason"),
    )


def normalize_event_time(payloads: DataFrame) -> DataFrame:
    """Wall-clock measurement time and day of every station payload with object data."""
    r = station_responses(payloads).where(F.coalesce(F.col("data_is_object"), F.lit(False)))
    t = parse_wall_clock("time_text")
    return r.select("payload_id", t.alias("measured_at"), F.to_date(t).alias("day"))


def weather_json_explode(payloads: DataFrame) -> DataFrame:
    """Daily rows from weather-feed payloads; rows whose date does not parse are dropped."""
    return weather_forecasts(payloads).drop("day")


def weather_forecasts(payloads: DataFrame) -> DataFrame:
    """The rows of `weather_json_explode` with `day`, on which they were requested."""
    rows = payloads.where(F.col("feed") == "weather")
    v = F.try_parse_json("payload")
    arrays = rows.select(
        "payload_id",
        "sensor_id",
        "day",
        F.try_variant_get(v, "$.daily.time", "array<string>").alias("_t"),
        *[F.try_variant_get(v, f"$.daily.{m}", "array<double>").alias(f"_{m}") for m in WEATHER_MEASURES],
    )
    exploded = arrays.select("payload_id", "sensor_id", "day", F.posexplode("_t").alias("pos", "_d"), *[f"_{m}" for m in WEATHER_MEASURES])
    d = F.trim("_d")
    date = F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(d, "yyyy-MM-dd"))
    out = exploded.select(
        "payload_id",
        "sensor_id",
        "day",
        date.alias("date"),
        *[F.get(F.col(f"_{m}"), F.col("pos")).alias(m) for m in WEATHER_MEASURES],
    )
    return out.where(F.col("date").isNotNull())
