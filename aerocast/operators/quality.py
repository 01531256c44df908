"""Weather table shaping and the expectation rules checked before tables are written.

Each rule yields (rule, observed, unexpected_count, success). All rules of a table
are evaluated in a single aggregate pass over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.expressions import nan_to_null
from aerocast.sources.feeds import WEATHER_MEASURES

WEATHER_SCHEMA = T.StructType(
    [T.StructField("sensor_id", T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
)

# Accepted weather ranges: (rule, column, lowest, highest); None leaves a side open.
WEATHER_RANGES = [
    ("weather_temperature_range", "temperature_2m_mean", -80.0, 60.0),
    ("weather_precipitation_min", "precipitation_sum", -0.1, None),
    ("weather_wind_speed_min", "wind_speed_10m_max", 0.0, None),
]

TIE_ORDER = ["fetched_at", *WEATHER_MEASURES]


def latest_fetch(weather: DataFrame) -> DataFrame:
    """One row per (sensor, date): the latest fetch, ties to the larger measures, nulls last.

    `max(struct(...))` orders exactly like that (a null field sorts below any value)
    and merges map-side, so repeated fetches collapse before the shuffle.
    """
    best = weather.groupBy("sensor_id", "date").agg(F.max(F.struct(*TIE_ORDER)).alias("_w"))
    return best.select("sensor_id", "date", *[F.col(f"_w.{m}").alias(m) for m in WEATHER_MEASURES], F.col("_w.fetched_at").alias("fetched_at"))


def conform_schema(df: DataFrame, schema: T.StructType = WEATHER_SCHEMA) -> DataFrame:
    """Coerce rows to `schema`: missing columns become null, extras are dropped, NaN becomes null."""
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name).try_cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _rule_rows(agg: DataFrame, rules: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one aggregate row into rule rows: (rule, observed column, unexpected column, success expr)."""
    parts = ", ".join(f"'{r}', CAST({o} AS DOUBLE), CAST({u} AS BIGINT), {s}" for r, o, u, s in rules)
    return agg.selectExpr(f"stack({len(rules)}, {parts}) as (rule, observed, unexpected_count, success)")


def weather_rules(weather: DataFrame) -> DataFrame:
    """Range, unique-key and row-count rules over a weather table (nulls ignored)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    rules = []
    for rule, col, lo, hi in WEATHER_RANGES:
        v = nan_to_null(F.col(col))
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (v < lo)
        if hi is not None:
            bad = bad | (v > hi)
        aggs.append(F.count_if(v.isNotNull() & bad).alias(f"{rule}_u"))
        rules.append((rule, "NULL", f"{rule}_u", f"{rule}_u = 0"))
    keys = weather.groupBy("sensor_id", "date").agg(F.count(F.lit(1)).alias("c"))
    dup = keys.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("dup"))
    base = weather.agg(*aggs)
    both = base.unionByName(dup, allowMissingColumns=True)
    agg = both.agg(*[F.max(c).alias(c) for c in both.columns])
    rules.append(("weather_unique_key", "NULL", "dup", "dup = 0"))
    rules.append(("weather_row_count", "n", "IF(n >= 1, 0, 1)", "n >= 1"))
    return _rule_rows(agg, rules)


def readings_rules(readings: DataFrame) -> DataFrame:
    """Minimum and row-count rules over raw readings."""
    p = nan_to_null(F.col("pm25"))
    agg = readings.agg(
        F.min(p).alias("pmin"), F.count_if(p < 0).alias("neg"), F.count(F.lit(1)).alias("n")
    )
    return _rule_rows(
        agg,
        [
            ("readings_pm25_min", "pmin", "neg", "neg = 0"),
            ("readings_row_count", "n", "IF(n >= 1, 0, 1)", "n >= 1"),
        ],
    )


def validation_report(readings: DataFrame, weather: DataFrame) -> DataFrame:
    return readings_rules(readings).unionByName(weather_rules(weather))


def in_range(weather: DataFrame) -> DataFrame:
    """`weather` with null in place of NaN and of values outside their accepted range."""
    limits = {column: (lo, hi) for _, column, lo, hi in WEATHER_RANGES}
    for c in WEATHER_MEASURES:
        lo, hi = limits.get(c, (None, None))
        v = nan_to_null(F.col(c))
        ok = (F.lit(True) if lo is None else v >= lo) & (F.lit(True) if hi is None else v <= hi)
        weather = weather.withColumn(c, F.when(ok, v))
    return weather


def weather_forecast_error(forecasts: DataFrame, recorded: DataFrame) -> DataFrame:
    """How far forecasts miss the weather recorded later, per measure and lead in days.

    Args:
        forecasts: sensor_id, date, the measures, and `day`, on which the forecast was made. Each
            counts, also where several are for the same day.
        recorded: sensor_id, date and the measures, one row per sensor and day.

    Pairs in which either side is null or NaN do not count. Between two wind directions the error is
    the smaller angle, so 350 and 10 degrees differ by 20.
    """
    record = recorded.select("sensor_id", "date", *[nan_to_null(F.col(m)).alias(f"_{m}") for m in WEATHER_MEASURES])
    pairs = forecasts.join(record, ["sensor_id", "date"])
    errors = [nan_to_null(F.col(m)) - F.col(f"_{m}") for m in WEATHER_MEASURES]
    turn = WEATHER_MEASURES.index("wind_direction_10m_dominant")
    errors[turn] = F.abs(F.pmod(errors[turn] + 180, F.lit(360.0)) - 180)
    each = F.array(*[F.struct(F.lit(m).alias("measure"), e.alias("error")) for m, e in zip(WEATHER_MEASURES, errors)])
    rows = pairs.select(F.datediff("date", "day").alias("lead"), F.inline(each)).where(F.col("error").isNotNull())
    return rows.groupBy("measure", "lead").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("error")).alias("mae"), F.avg(F.col("error") * F.col("error")).alias("mse")
    )


def weather_coverage(series: DataFrame, weather_keys: DataFrame) -> DataFrame:
    """Per sensor: days in its reading span (first to last daily value), days with a
    weather row, days without one and the first of those.

    `weather_keys` holds (sensor_id, date) of every weather row from any source. A
    sensor's span is bounded by the calendar, so the day list stays small per sensor
    however many readings it has.
    """
    span = series.groupBy("sensor_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.select("sensor_id", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    have = weather_keys.select("sensor_id", "date").distinct().withColumn("_w", F.lit(True))
    j = days.join(have, ["sensor_id", "date"], "left")
    return j.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("span_days"),
        F.count("_w").alias("weather_days"),
        F.count_if(F.col("_w").isNull()).alias("missing_days"),
        F.min(F.when(F.col("_w").isNull(), F.col("date"))).alias("first_missing"),
    )
