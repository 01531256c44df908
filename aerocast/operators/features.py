"""Daily features: lags, rolling means and the nearest-neighbour average.

All windows run per sensor over the daily series, one row per sensor-day, so a
partition holds at most a sensor's days however many raw readings it has. Lags and
the rolling mean share one window specification and therefore one sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.expressions import haversine_km, haversine_term

ENGINEERED = ["pm25_lag_1d", "pm25_lag_2d", "pm25_lag_3d", "pm25_rolling_3d", "pm25_nearby_avg"]


def _by_sensor(key: str = "sensor_id", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def lag_features(series: DataFrame, column: str = "pm25", lags=(1, 2, 3), key: str = "sensor_id", order: str = "date") -> DataFrame:
    """`{column}_lag_{n}d` = the value n rows earlier in the key's date order."""
    w = _by_sensor(key, order)
    return series.select("*", *[F.lag(column, n).over(w).alias(f"{column}_lag_{n}d") for n in lags])


def rolling_mean(series: DataFrame, column: str = "pm25", rows: int = 3, new_column: str | None = None,
                 key: str = "sensor_id", order: str = "date") -> DataFrame:
    """Mean of the previous `rows` rows, current row excluded, nulls skipped."""
    w = _by_sensor(key, order).rowsBetween(-rows, -1)
    return series.withColumn(new_column or f"{column}_rolling_{rows}d", F.avg(column).over(w))


def lag_and_rolling(series: DataFrame, column: str = "pm25", lags=(1, 2, 3), rows: int = 3,
                    key: str = "sensor_id", order: str = "date") -> DataFrame:
    """Row-counted lags and the rolling mean in a single window pass."""
    w = _by_sensor(key, order)
    return series.select(
        "*",
        *[F.lag(column, n).over(w).alias(f"{column}_lag_{n}d") for n in lags],
        F.avg(column).over(w.rowsBetween(-rows, -1)).alias(f"{column}_rolling_{rows}d"),
    )


def last_rows(series: DataFrame, n: int, key: str = "sensor_id", order: str = "date") -> DataFrame:
    """The last `n` rows of each key in `order`; the rank filter lets Spark keep only
    `n` rows per key in each task before the shuffle."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def calendar_lag_features(series: DataFrame, column: str = "pm25", lags=(1, 2, 3), days: int = 3) -> DataFrame:
    """Lags and rolling mean measured in calendar days: a missing day gives null."""
    w = Window.partitionBy("sensor_id").orderBy(F.unix_date("date"))
    return series.select(
        "sensor_id",
        "date",
        *[F.max(column).over(w.rangeBetween(-n, -n)).alias(f"{column}_lag_{n}d") for n in lags],
        F.avg(column).over(w.rangeBetween(-days, -1)).alias(f"{column}_rolling_{days}d"),
    )


# Smallest first cube side of the neighbour search, as a chord of the unit sphere (about 6 cm).
MIN_CUBE_SIDE = 2.0**-27


def _unit_vectors(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.select(
        "*",
        (F.cos(lat) * F.cos(lon)).alias("_x"),
        (F.cos(lat) * F.sin(lon)).alias("_y"),
        F.sin(lat).alias("_z"),
    )


def _cells(side: float, prefix: str = "") -> list:
    return [F.floor(F.col(f"_{a}") / F.lit(side)).alias(f"{prefix}c{a}") for a in "xyz"]


def nearest_sensors(sensors: DataFrame, k: int = 3, initial_side: float | None = None,
                    max_per_cube: int = 256) -> DataFrame:
    """The k nearest other located sensors of each located sensor by great-circle distance.

    Ranked by (distance_km, neighbor_id). The search is exact without pairing every
    sensor with every other: positions become unit vectors bucketed into cubes of a
    given side; a sensor is compared only with points in its 27 surrounding cubes,
    and its answer is final once its k-th chord distance is within the side, because
    any point outside those cubes is farther than the side. Unresolved sensors retry
    with a side four times larger. Only the k + 1 lowest ids per exact coordinate can ever
    be chosen, so a shared coordinate contributes at most k + 1 candidates. The first
    side shrinks until no cube holds more than `max_per_cube` candidates, so a crowded
    area starts with small cubes.
    """
    located = (
        sensors.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("sensor_id", "latitude", "longitude")
        .dropDuplicates(["sensor_id"])
    )
    # One row per sensor: cached, because every round of the search reads it again.
    located = _unit_vectors(located).persist()
    at_point = Window.partitionBy("latitude", "longitude").orderBy("sensor_id")
    points = located.withColumn("_r", F.row_number().over(at_point)).where(F.col("_r") <= k + 1).drop("_r")
    points = points.select(
        F.col("sensor_id").alias("neighbor_id"),
        F.col("latitude").alias("n_lat"),
        F.col("longitude").alias("n_lon"),
        "_x", "_y", "_z",
    ).persist()

    if initial_side is None:
        ext = located.agg(
            F.count(F.lit(1)).alias("n"),
            F.greatest(
                F.max("_x") - F.min("_x"), F.max("_y") - F.min("_y"), F.max("_z") - F.min("_z")
            ).alias("e"),
        ).first()
        n = ext["n"] or 0
        extent = ext["e"] or 0.0
        if n == 0:
            return located.select(
                "sensor_id",
                F.lit(None).cast("bigint").alias("neighbor_id"),
                F.lit(None).cast("int").alias("rank"),
                F.lit(None).cast("double").alias("distance_km"),
            ).where(F.lit(False))
        guess = max(extent, 1e-6) * math.sqrt(k / max(n, 1))
        initial_side = 2.0 ** math.floor(math.log2(max(guess, 2.0**-20)))
        # The guess assumes even density. Where sensors crowd (one city may hold a large
        # share of them), shrink the first cube until no cube holds more than
        # `max_per_cube` candidates, so no sensor is compared with a whole crowd.
        while initial_side > MIN_CUBE_SIDE:
            busiest = points.groupBy(*_cells(initial_side)).count().agg(F.max("count")).first()[0] or 0
            if busiest <= max_per_cube:
                break
            initial_side /= 4.0

    offsets = F.array(*[
        F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)
    ])
    side = initial_side
    pending = located
    found = []
    while True:
        final = side >= 2.0
        q = pending.select("sensor_id", "latitude", "longitude", *_cells(side), F.explode(offsets).alias("o")).select(
            "sensor_id",
            "latitude",
            "longitude",
            (F.col("cx") + F.col("o.dx")).alias("px"),
            (F.col("cy") + F.col("o.dy")).alias("py"),
            (F.col("cz") + F.col("o.dz")).alias("pz"),
        )
        p = points.select("neighbor_id", "n_lat", "n_lon", *_cells(side, "p"))
        pairs = q.join(
            p,
            (q.px == p.pcx) & (q.py == p.pcy) & (q.pz == p.pcz) & (q.sensor_id != p.neighbor_id),
        ).select(
            "sensor_id",
            "neighbor_id",
            haversine_km("latitude", "longitude", "n_lat", "n_lon").alias("distance_km"),
            (2 * F.sqrt(haversine_term("latitude", "longitude", "n_lat", "n_lon"))).alias("_chord"),
        )
        w = Window.partitionBy("sensor_id").orderBy("distance_km", "neighbor_id")
        top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        if final:
            found.append(top)
            break
        w_all = Window.partitionBy("sensor_id")
        top = top.withColumn("_n", F.count(F.lit(1)).over(w_all)).withColumn("_far", F.max("_chord").over(w_all))
        ok = (F.col("_n") >= k) & (F.col("_far") <= F.lit(side * (1 - 1e-9)))
        # Each round's answers are small (k rows per sensor); keeping them cached lets the
        # next round's work list and the final union reuse them without recomputation.
        top = top.persist()
        found.append(top.where(ok))
        done = top.where(ok).select("sensor_id")
        # The work list is checkpointed to the shared folder: each round's plan then starts
        # from stored rows instead of nesting every earlier round (which doubles per round).
        pending = pending.join(done, "sensor_id", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        side *= 4.0

    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra, allowMissingColumns=True)
    return out.select("sensor_id", "neighbor_id", F.col("rank").cast("int").alias("rank"), "distance_km")


def nearby_average(series: DataFrame, edges: DataFrame, column: str = "pm25_lag_1d",
                   new_column: str = "pm25_nearby_avg") -> DataFrame:
    """Per (sensor, date): mean of the neighbours' non-null `column` on that date.

    `series` must carry `column`; `edges` is (sensor_id, neighbor_id). The result has
    one row per sensor-day that has at least one neighbour value.
    """
    vals = series.select(F.col("sensor_id").alias("neighbor_id"), "date", F.col(column).alias("_v")).where(
        F.col("_v").isNotNull()
    )
    return (
        edges.select("sensor_id", "neighbor_id")
        .join(vals, "neighbor_id")
        .groupBy("sensor_id", "date")
        .agg(F.avg("_v").alias(new_column))
    )


def with_nearby_average(features: DataFrame, edges: DataFrame, column: str = "pm25_lag_1d",
                        new_column: str = "pm25_nearby_avg") -> DataFrame:
    """Left-join the neighbour mean onto every row; rows without neighbours get null."""
    return features.join(nearby_average(features, edges, column, new_column), ["sensor_id", "date"], "left")


def air_quality_features(series: DataFrame, edges: DataFrame) -> DataFrame:
    """The feature table: value, three row lags, rolling mean and neighbour mean."""
    f = lag_and_rolling(series.select("sensor_id", "date", "pm25"))
    f = with_nearby_average(f, edges)
    return f.select("sensor_id", "date", "pm25", *ENGINEERED)


def complete_feature_rows(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feature rows into complete ones and the rest with the first missing column as reason."""
    needed = ["pm25", *ENGINEERED]
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull()
    reason = None
    for c in needed:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing_{c}")) if reason is None else reason.when(cond, F.lit(f"missing_{c}"))
    kept = features.where(complete)
    dropped = features.where(~complete).withColumn("reason", reason)
    return kept, dropped


def feature_null_profile(features: DataFrame) -> DataFrame:
    """Per day and engineered feature: rows with a value, and how many of them lack the feature."""
    have = features.where(F.col("pm25").isNotNull())
    agg = have.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in ENGINEERED]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in ENGINEERED)
    return agg.selectExpr("date", "rows", f"stack({len(ENGINEERED)}, {stack}) as (feature, nulls)").select(
        "date", "feature", "rows", "nulls"
    )
