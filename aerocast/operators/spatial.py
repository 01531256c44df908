"""Map surfaces: grid bounds, inverse-distance-weighted interpolation and colour levels.

The surface of a day is sum(v / d^p) / sum(1 / d^p) over that day's points for every
grid cell. The work is cells x points per day. It is split into tasks by (day,
point block, grid tile): each task builds its tile's cells from the grid parameters
and folds its block of points into per-cell partial sums with NumPy, so no task
holds more than one tile and one block, and nothing pairs rows in a join. One
aggregation by cell adds the blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.expressions import EARTH_RADIUS_KM
from aerocast.session import spread_by

# Configured map box: longitude -17..50, latitude 48..73.
DEFAULT_BOX = (-17.0, 50.0, 48.0, 73.0)

# A zero distance is replaced by this so a point on a cell dominates it.
ZERO_DISTANCE = 1e-10

# Distances that a task holds at a time, whatever the number of points: some 2 MB, which stay in cache.
DISTANCES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class Grid:
    """n x n points with both ends of each axis included; ix runs along longitude."""

    n: int = 800
    lon_min: float = DEFAULT_BOX[0]
    lon_max: float = DEFAULT_BOX[1]
    lat_min: float = DEFAULT_BOX[2]
    lat_max: float = DEFAULT_BOX[3]

    def lon(self, ix):
        return self.lon_min + ix * (self.lon_max - self.lon_min) / (self.n - 1)

    def lat(self, iy):
        return self.lat_min + iy * (self.lat_max - self.lat_min) / (self.n - 1)


def grid_bounds(sites: DataFrame, pad: float = 0.1) -> DataFrame:
    """The located sensors' extent padded by `pad` of its span on each side."""
    located = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    e = located.agg(
        F.min("longitude").alias("a"), F.max("longitude").alias("b"), F.min("latitude").alias("c"), F.max("latitude").alias("d")
    )
    return e.select(
        (F.col("a") - pad * (F.col("b") - F.col("a"))).alias("lon_min"),
        (F.col("b") + pad * (F.col("b") - F.col("a"))).alias("lon_max"),
        (F.col("c") - pad * (F.col("d") - F.col("c"))).alias("lat_min"),
        (F.col("d") + pad * (F.col("d") - F.col("c"))).alias("lat_max"),
    )


def grid_points(spark, grid: Grid) -> DataFrame:
    """All cells of `grid` as rows (ix, iy, longitude, latitude)."""
    g = spark.range(grid.n * grid.n)
    ix = (F.col("id") % grid.n).cast("int")
    iy = (F.col("id") / grid.n).cast("int")
    step_lon = (grid.lon_max - grid.lon_min) / (grid.n - 1)
    step_lat = (grid.lat_max - grid.lat_min) / (grid.n - 1)
    return g.select(
        ix.alias("ix"),
        iy.alias("iy"),
        (F.lit(grid.lon_min) + ix * F.lit(step_lon)).alias("longitude"),
        (F.lit(grid.lat_min) + iy * F.lit(step_lat)).alias("latitude"),
    )


def _distances(metric: str, cell_lon, cell_lat, p_lon, p_lat):
    if metric == "degrees":
        return np.hypot(cell_lon[:, None] - p_lon[None, :], cell_lat[:, None] - p_lat[None, :])
    la1, la2 = np.radians(cell_lat)[:, None], np.radians(p_lat)[None, :]
    dlat = la2 - la1
    dlon = np.radians(p_lon)[None, :] - np.radians(cell_lon)[:, None]
    a = np.sin(dlat / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(a), 1.0))


def _tile_kernel(grid: Grid, tiles: int, power: float, metric: str, chunk: int):
    cells = grid.n * grid.n
    per_tile = math.ceil(cells / tiles)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        tile = int(pdf["_tile"].iloc[0])
        lo, hi = tile * per_tile, min(cells, (tile + 1) * per_tile)
        ids = np.arange(lo, hi, dtype=np.int64)
        ix, iy = (ids % grid.n).astype(np.int32), (ids // grid.n).astype(np.int32)
        lon, lat = grid.lon(ix.astype(np.float64)), grid.lat(iy.astype(np.float64))
        p_lon = pdf["longitude"].to_numpy(np.float64)
        p_lat = pdf["latitude"].to_numpy(np.float64)
        p_val = pdf["value"].to_numpy(np.float64)
        num = np.empty(len(ids))
        den = np.empty(len(ids))
        step = max(1, min(chunk, DISTANCES_AT_ONCE // len(pdf)))
        for s in range(0, len(ids), step):
            d = _distances(metric, lon[s:s + step], lat[s:s + step], p_lon, p_lat)
            d[d == 0] = ZERO_DISTANCE
            w = 1.0 / d**power
            num[s:s + step] = w @ p_val
            den[s:s + step] = w.sum(axis=1)
        return pd.DataFrame(
            {"date": pdf["date"].iloc[0], "ix": ix, "iy": iy, "longitude": lon, "latitude": lat, "num": num, "den": den}
        )

    return kernel


def idw_surface(points: DataFrame, grid: Grid, power: float = 2.0, metric: str = "degrees",
                tile_cells: int = 65536, block_points: int = 4096, chunk_cells: int = 4096) -> DataFrame:
    """Inverse-distance surface per day over `grid` from points (date, longitude, latitude, value).

    `metric` is 'degrees' (Euclidean in degrees) or 'haversine' (great-circle km).
    Days without points give no cells. A task computes up to `chunk_cells` cells at a time, fewer
    where they have many points.
    """
    tiles = max(1, math.ceil(grid.n * grid.n / tile_cells))
    pts = points.select("date", "longitude", "latitude", "value").where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("value").isNotNull()
    )
    per_day = pts.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / block_points)).cast("int")
    keyed = pts.join(per_day, "date").withColumn("_block", F.pmod(F.xxhash64("longitude", "latitude", "value"), blocks))
    spread = keyed.select("*", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("_tile"))
    schema = "date date, ix int, iy int, longitude double, latitude double, num double, den double"
    spread = spread_by(spread, "date", "_block", "_tile")
    partial = spread.groupBy("date", "_block", "_tile").applyInPandas(_tile_kernel(grid, tiles, power, metric, chunk_cells), schema)
    total = partial.groupBy("date", "ix", "iy").agg(
        F.first("longitude").alias("longitude"),
        F.first("latitude").alias("latitude"),
        F.sum("num").alias("num"),
        F.sum("den").alias("den"),
    )
    return total.select("date", "ix", "iy", "longitude", "latitude", (F.col("num") / F.col("den")).alias("value"))


def _two_lowest(values: np.ndarray) -> np.ndarray:
    """The lowest and the second lowest value of each column, infinite where there are fewer."""
    return np.partition(np.vstack([values, np.full((2, values.shape[1]), np.inf)]), 1, axis=0)[:2]


def _compare_kernel(power: float, days: int):
    """Weighted sums over the source points of a group for each of its target points, on the same day.

    The weight of two places is the same on every day, so it is worked out once and a matrix product
    applies it to all days of the group.
    """
    place = ["sensor_id", "longitude", "latitude"]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        here, others = pdf[pdf["is_target"]], pdf[pdf["is_source"]]
        targets, sources = here[place].drop_duplicates(), others[place].drop_duplicates()
        at, day = here.groupby(place, sort=False).ngroup().to_numpy(), here["day"].to_numpy() % days
        cells = others.groupby(place, sort=False).ngroup().to_numpy(), others["day"].to_numpy() % days
        values, counts = np.zeros((2, len(sources), days))
        lowest, highest = np.full((2, len(sources), days), np.inf)
        v = others["value"].to_numpy()
        np.add.at(values, cells, v)
        np.add.at(counts, cells, 1.0)
        np.minimum.at(lowest, cells, v)
        np.minimum.at(highest, cells, -v)

        by_day = np.hstack([values, counts])
        sums = np.empty((len(targets), 2 * days))
        step = max(1, DISTANCES_AT_ONCE // max(1, len(sources)))
        for s in range(0, len(targets), step):
            t = targets.iloc[s:s + step]
            d = _distances("degrees", t["longitude"].to_numpy(), t["latitude"].to_numpy(), sources["longitude"].to_numpy(), sources["latitude"].to_numpy())
            d[d == 0] = ZERO_DISTANCE
            w = 1.0 / d**power
            w[t["sensor_id"].to_numpy()[:, None] == sources["sensor_id"].to_numpy()] = 0.0
            sums[s:s + step] = w @ by_day

        def bound(extremes: np.ndarray, own: np.ndarray) -> np.ndarray:
            first, second = _two_lowest(extremes)[:, day]
            return np.where(here["is_source"] & (own == first), second, first)

        observed = here["value"].to_numpy()
        return here[["sensor_id", "day"]].assign(
            observed=observed, num=sums[at, day], den=sums[at, days + day], lo=bound(lowest, observed), hi=-bound(highest, -observed),
        )

    return kernel


def leave_one_out(points: DataFrame, power: float = 2.0, block_points: int = 4096, days: int = 8) -> DataFrame:
    """What the surface of each day would show at each point's place if that point were missing.

    Args:
        points: sensor_id, date, longitude, latitude and value, one row per sensor and day; rows
            without coordinates or value are left out.
        block_points: a day's points are split into blocks of about this many, and one task compares
            two blocks, so no task holds a whole day of a large network.
        days: successive days that are compared together, since most sensors report on each from the
            same place.

    Returns sensor_id, date, observed and estimated, which is null where the day has no other point.
    Points at the same place count for each other. The own weight is left out of the sums rather than
    taken off them, so a point has no trace in its estimate.
    """
    pts = points.select("sensor_id", F.unix_date("date").alias("day"), "longitude", "latitude", "value").dropna()
    # Stored once: the count of each day and the comparison both read the points.
    pts = pts.withColumn("period", F.floor(F.col("day") / days)).checkpoint(eager=True)
    per_day = pts.groupBy("period", "day").agg(F.count(F.lit(1)).alias("_n"))
    per_period = per_day.groupBy("period").agg(F.ceil(F.max("_n") / block_points).cast("int").alias("_blocks"))
    own = pts.join(per_period, "period").withColumn("_own", F.pmod(F.xxhash64("sensor_id"), F.col("_blocks")).cast("int"))

    def role(target, source, is_target, is_source):
        return F.struct(target.alias("target"), source.alias("source"), F.lit(is_target).alias("is_target"), F.lit(is_source).alias("is_source"))

    mine = F.col("_own")
    roles = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda k: F.when(k == mine, F.array(role(k, k, True, True))).otherwise(
        F.array(role(mine, k, True, False), role(k, mine, False, True))))
    dealt = own.select("sensor_id", "period", "day", "longitude", "latitude", "value", F.inline(F.flatten(roles)))

    schema = "sensor_id bigint, day int, observed double, num double, den double, lo double, hi double"
    sums = spread_by(dealt, "period", "target", "source").groupBy("period", "target", "source").applyInPandas(_compare_kernel(power, days), schema)
    total = sums.groupBy("sensor_id", "day").agg(
        F.first("observed").alias("observed"), F.sum("num").alias("num"), F.sum("den").alias("den"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    # Rounding must not carry a mean beyond the values that it is the mean of.
    mean = F.greatest(F.least(F.col("num") / F.col("den"), F.col("hi")), F.col("lo"))
    return total.select("sensor_id", F.date_from_unix_date("day").alias("date"), "observed", F.when(F.col("den") > 0, mean).alias("estimated"))


def surface_color_scale(cells: DataFrame, levels: int = 512, floor_value: float = 0.0, ceiling: float = 500.0) -> DataFrame:
    """Colour level of every cell on a `levels`-step ramp scaled per day.

    lo = max(floor_value, day min), hi = max(day max, ceiling).
    """
    per_day = cells.groupBy("date").agg(
        F.greatest(F.lit(floor_value), F.min("value")).alias("_lo"), F.greatest(F.max("value"), F.lit(ceiling)).alias("_hi")
    )
    scaled = F.floor(F.lit(levels) * (F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    level = F.least(F.greatest(scaled, F.lit(0)), F.lit(levels - 1)).cast("int")
    return cells.join(per_day, "date").select("date", "ix", "iy", level.alias("level"))
