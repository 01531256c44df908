"""Model search per sensor: feature views, chronological splits, fits, selection and scoring.

Every sensor gets its own models. Fitting and scoring run in Python workers through
grouped `applyInArrow` / `cogroup`, one group per sensor: its rows are shuffled once and
binned once for all feature sets. A group holds one sensor's daily rows, bounded by its
history's length in days, never by the raw reading volume. Splits, metrics comparisons,
selection and bookkeeping are plain DataFrame operations.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.operators import boosting as B
from aerocast.session import spread_by
from aerocast.sources.feeds import WEATHER_MEASURES

# Named feature sets in search order; each also has the four weather measures first.
FEATURE_SETS = [
    ("baseline", []),
    ("rolling", ["pm25_rolling_3d"]),
    ("nearby", ["pm25_nearby_avg"]),
    ("lagged_1d", ["pm25_lag_1d"]),
    ("lagged_2d", ["pm25_lag_1d", "pm25_lag_2d"]),
    ("lagged_3d", ["pm25_lag_1d", "pm25_lag_2d", "pm25_lag_3d"]),
    ("complete", ["pm25_lag_1d", "pm25_lag_2d", "pm25_lag_3d", "pm25_rolling_3d", "pm25_nearby_avg"]),
]
SET_ORDER = {name: i for i, (name, _) in enumerate(FEATURE_SETS)}
# Every column that some feature set uses; the last set has them all.
ALL_FEATURES = [*WEATHER_MEASURES, *FEATURE_SETS[-1][1]]

# A sensor is trained on when it has this many labelled rows, and this many of them are test rows.
MIN_ROWS, MIN_TEST, TRAIN_SHARE = 10, 2, 0.8

NODE_TYPE = (
    "array<struct<tree:int,node:int,feature:int,threshold:double,missing_left:boolean,left:int,right:int,value:double>>"
)
MODEL_SCHEMA = (
    "feature_set string, sensor_id bigint, restart int, seed bigint, r2 double, mse double, "
    f"train_size bigint, test_size bigint, base_score double, feature_names array<string>, nodes {NODE_TYPE}"
)

NODES = pa.struct([pa.field(n, pa.from_numpy_dtype(B.NODE_DTYPE[n])) for n in B.NODE_FIELDS])
MODEL_FIELDS = {
    "feature_set": pa.string(), "sensor_id": pa.int64(), "restart": pa.int32(), "seed": pa.int64(), "r2": pa.float64(), "mse": pa.float64(),
    "train_size": pa.int64(), "test_size": pa.int64(), "base_score": pa.float64(), "feature_names": pa.list_(pa.string()), "nodes": pa.list_(NODES),
}

# Seeds of the restarts: multiples of this step.
SEED_STEP = 165439


def feature_names(feature_set: str) -> list[str]:
    return [*WEATHER_MEASURES, *dict(FEATURE_SETS)[feature_set]]


def feature_view_join(features: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Each sensor-day's features with the same day's weather."""
    return features.join(weather.select("sensor_id", "date", *WEATHER_MEASURES), ["sensor_id", "date"], how)


def feature_sets(joined: DataFrame) -> DataFrame:
    """One row per joined row and feature set: (sensor_id, date, feature_set, features, label), and
    `split` where the rows have one."""
    sets = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature_set"),
                F.array(*[F.col(c).cast("double") for c in feature_names(name)]).alias("features"),
            )
            for name, _ in FEATURE_SETS
        ]
    )
    split = [c for c in joined.columns if c == "split"]
    return joined.select("sensor_id", "date", F.col("pm25").alias("label"), *split, F.explode(sets).alias("_s")).select(
        "sensor_id", "date", F.col("_s.feature_set").alias("feature_set"), F.col("_s.features").alias("features"), "label", *split
    )


def training_tasks(sets: DataFrame, min_rows: int = MIN_ROWS, min_test: int = MIN_TEST, train_share: float = TRAIN_SHARE) -> DataFrame:
    """(feature_set, sensor_id) pairs with enough labelled rows, with their split sizes."""
    n = sets.where(F.col("label").isNotNull()).groupBy("feature_set", "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    train = F.floor(F.col("n") * train_share).cast("bigint")
    return (
        n.select("feature_set", "sensor_id", train.alias("train_size"), (F.col("n") - train).alias("test_size"))
        .where((F.col("train_size") + F.col("test_size") >= min_rows) & (F.col("test_size") >= min_test))
    )


def train_test_split(joined: DataFrame, min_rows: int = MIN_ROWS, min_test: int = MIN_TEST, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Labelled rows of the sensors that can be trained on, with split 'train' for the first
    `train_share` of each sensor's rows by date and 'test' for the rest.

    All feature sets of a sensor share its rows, so the split is made before they are formed.
    """
    labelled = joined.where(F.col("pm25").isNotNull())
    sensor = Window.partitionBy("sensor_id")
    n = F.count(F.lit(1)).over(sensor)
    train = F.floor(n * train_share)
    return (
        labelled.select("*", F.row_number().over(sensor.orderBy("date")).alias("_rn"), n.alias("_n"), train.alias("_train"))
        .where((F.col("_n") >= min_rows) & (F.col("_n") - F.col("_train") >= min_test))
        .withColumn("split", F.when(F.col("_rn") <= F.col("_train"), F.lit("train")).otherwise(F.lit("test")))
        .drop("_rn", "_n", "_train")
    )


def search_models(X: np.ndarray, y: np.ndarray, splits: list[tuple[int, int]], params: B.BoostParams, restarts: int = 1) -> list[dict]:
    """A model for each split, feature set and restart from one sensor's rows in date order.

    Columns of `X` are ALL_FEATURES. A split (train, end) has its first `train` rows binned once for all
    its models, which learn from them; the rows from there to `end` test them.
    """
    # Without subsampling every restart fits the same model, so one fit serves all.
    seeds = [SEED_STEP * r for r in range(restarts if params.subsample < 1.0 else 1)]
    tasks = []
    for train, _ in splits:
        data = B.binned(X, params.max_bins, train)
        tasks += [B.Task(data, train, [ALL_FEATURES.index(c) for c in feature_names(name)], seed) for name, _ in FEATURE_SETS for seed in seeds]
    fitted = []
    for _, together in itertools.groupby(tasks, lambda t: t.data.n_bins):
        fitted += B.fit_together(list(together), y, params)
    out, fits = [], iter(fitted)
    for place, (train, end) in enumerate(splits):
        for name, _ in FEATURE_SETS:
            of_set = [next(fits) for _ in seeds]
            for r in range(restarts):
                base, nodes, said = of_set[r % len(seeds)]
                r2, mse = B.r2_mse(y[train:end], said[train:end])
                out.append({
                    "split": place, "feature_set": name, "restart": r, "seed": SEED_STEP * r, "r2": r2, "mse": mse, "train_size": train,
                    "test_size": end - train, "base_score": base, "feature_names": feature_names(name), "nodes": nodes,
                })
    return out


def _model_table(models: list[dict], sensor: pa.Scalar) -> pa.Table:
    """The models of one sensor as MODEL_FIELDS."""
    nodes = np.concatenate([m["nodes"] for m in models]) if models else np.empty(0, B.NODE_DTYPE)
    ends = np.cumsum([0, *(len(m["nodes"]) for m in models)])
    rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(nodes[n])) for n in B.NODE_FIELDS], fields=list(NODES))
    columns = {n: pa.array([m[n] for m in models], t) for n, t in MODEL_FIELDS.items() if n not in ("sensor_id", "nodes")}
    columns |= {"sensor_id": pa.repeat(sensor, len(models)), "nodes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)}
    return pa.table({n: columns[n] for n in MODEL_FIELDS})


def _inputs(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select("sensor_id", "date", *more, *[F.col(c).cast("double").alias(c) for c in ["pm25", *ALL_FEATURES]])


def _matrix(rows: pa.Table, columns: list[str]) -> np.ndarray:
    return np.column_stack([rows[c].to_numpy() for c in columns])


def train_sensor_models(split_rows: DataFrame, params: B.BoostParams = B.BoostParams(), restarts: int = 1) -> DataFrame:
    """Fit boosted trees per feature set and sensor on the train rows of `train_test_split`; test metrics per restart."""

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        train = rows["split"].to_pylist().count("train")
        models = search_models(_matrix(rows, ALL_FEATURES), rows["pm25"].to_numpy(), [(train, len(rows))], params, restarts)
        return _model_table(models, rows["sensor_id"][0])

    return spread_by(_inputs(split_rows, "split"), "sensor_id").groupBy("sensor_id").applyInArrow(search, MODEL_SCHEMA)


def models_as_of(joined: DataFrame, origins: list[dt.date], params: B.BoostParams = B.BoostParams()) -> DataFrame:
    """Each sensor's models as they would have been trained at the start of each of `origins`.

    One row per origin, feature set and sensor that has enough labelled rows before the origin;
    later rows have no part in it. A sensor's rows are shuffled once for all origins.
    """
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        ends = [int((rows["date"].to_numpy() < np.datetime64(o)).sum()) for o in origins]
        splits = {o: (int(n * TRAIN_SHARE), n) for o, n in zip(origins, ends) if n >= MIN_ROWS and n - int(n * TRAIN_SHARE) >= MIN_TEST}
        models = search_models(_matrix(rows, ALL_FEATURES), rows["pm25"].to_numpy(), list(splits.values()), params)
        days = list(splits)
        return _model_table(models, rows["sensor_id"][0]).add_column(0, "origin", pa.array([days[m["split"]] for m in models], pa.date32()))

    rows = joined.where(F.col("pm25").isNotNull() & (F.col("date") < F.lit(max(origins))))
    return spread_by(_inputs(rows), "sensor_id").groupBy("sensor_id").applyInArrow(search, f"origin date, {MODEL_SCHEMA}")


def best_restart(models: DataFrame) -> DataFrame:
    """Per task, the restart with the highest test R²; the earliest restart wins a tie."""
    w = Window.partitionBy("feature_set", "sensor_id").orderBy(F.col("r2").desc_nulls_last(), "restart")
    return models.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_model_per_sensor(models: DataFrame, *also: str) -> DataFrame:
    """Per sensor, and per value of the columns `also`, the feature set with the highest test R²; the
    earlier set wins a tie."""
    order = F.create_map(*[x for name, i in SET_ORDER.items() for x in (F.lit(name), F.lit(i))])
    w = Window.partitionBy("sensor_id", *also).orderBy(F.col("r2").desc_nulls_last(), order[F.col("feature_set")])
    return models.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def feature_importance(models: DataFrame) -> DataFrame:
    """Splits per feature in each model (the 'weight' importance)."""
    nodes = models.select("sensor_id", "feature_set", "feature_names", F.explode("nodes").alias("n")).where(
        F.col("n.feature") >= 0
    )
    return nodes.groupBy("sensor_id", "feature_set", F.element_at("feature_names", F.col("n.feature") + 1).alias("feature")).agg(
        F.count(F.lit(1)).alias("splits")
    )


def _score_kernel(rows: pa.Table, models: pa.Table) -> pa.Table:
    if not len(rows) or not len(models):
        return rows.select(["sensor_id", "date"])[:0].append_column("predicted_pm25", pa.array([], pa.float64()))
    parts = models["nodes"].combine_chunks()[:1].flatten()
    nodes = np.empty(len(parts), B.NODE_DTYPE)
    for name, values in zip(B.NODE_FIELDS, parts.flatten()):
        nodes[name] = values.to_numpy(zero_copy_only=False)
    predicted = B.predict(models["base_score"][0].as_py(), nodes, _matrix(rows, models["feature_names"][0].as_py()))
    return rows.select(["sensor_id", "date"]).append_column("predicted_pm25", pa.array(predicted))


def score(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Predictions for rows (sensor_id, date, weather and engineered columns) with each sensor's one model.

    Rows and models meet in a cogroup by sensor, so a model travels once to the task
    scoring its sensor instead of being joined onto every row.
    """
    r = rows.select("sensor_id", "date", *[F.col(c).cast("double").alias(c) for c in ALL_FEATURES])
    m = models.select("sensor_id", "base_score", "feature_names", "nodes")
    return r.groupBy("sensor_id").cogroup(m.groupBy("sensor_id")).applyInArrow(
        _score_kernel, "sensor_id bigint, date date, predicted_pm25 double"
    )


def skipped_sensors(rows: DataFrame, sensors: DataFrame, locations: DataFrame, recent: dt.date) -> DataFrame:
    """(sensor_id, reason) of the sensors whose history is not scored, for the first reason that applies.

    Args:
        rows: labelled rows of all sensors. `sensors`: further sensors, which may have no rows.
        locations: sensors with coordinates.
        recent: day on or after which a sensor must have a row.
    """
    counts = rows.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_n"), F.max("date").alias("_last"))
    known = counts.join(sensors.select("sensor_id").distinct(), "sensor_id", "full")
    known = known.join(locations.select("sensor_id", F.lit(True).alias("_located")), "sensor_id", "left")
    reason = (
        F.when(F.coalesce("_n", F.lit(0)) < MIN_ROWS, F.lit("few_rows"))
        .when(F.col("_last") < F.lit(recent), F.lit("no_recent_rows"))
        .when(F.col("_located").isNull(), F.lit("no_location"))
    )
    return known.select("sensor_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def register_models(winners: DataFrame, registry: DataFrame | None, dataset_version: int | None = None) -> DataFrame:
    """Winners as each sensor's next version: one more than its highest registered version."""
    if registry is None:
        nxt = winners.withColumn("version", F.lit(1))
    else:
        last = registry.groupBy("sensor_id").agg(F.max("version").alias("_v"))
        nxt = winners.join(last, "sensor_id", "left").withColumn("version", (F.coalesce("_v", F.lit(0)) + 1).cast("int")).drop("_v")
    return nxt.withColumn("dataset_version", F.lit(dataset_version).cast("int"))


def latest_model_version(registry: DataFrame) -> DataFrame:
    """Newest registered model per sensor."""
    best = registry.groupBy("sensor_id").agg(F.max("version").alias("version"))
    return registry.join(best, ["sensor_id", "version"])


def model_drift(registry: DataFrame) -> DataFrame:
    """Per sensor, the newest version's test R² against that of the version before it."""
    r2 = F.max(F.when(~F.isnan("r2"), F.col("r2"))).alias("r2")
    versions = registry.groupBy("sensor_id", F.col("version").cast("int").alias("version")).agg(r2)
    w = Window.partitionBy("sensor_id").orderBy(F.desc("version"))
    newest = versions.select(
        "*",
        F.lead("version").over(w).alias("previous_version"),
        F.lead("r2").over(w).alias("previous_r2"),
        F.row_number().over(w).alias("_rn"),
    ).where(F.col("_rn") == 1)
    change = F.col("r2") - F.col("previous_r2")
    return newest.select(
        "sensor_id", "version", "previous_version", "r2", "previous_r2", change.alias("r2_change"),
        F.coalesce(change < 0, F.lit(False)).alias("fell"),
    )


def persistence_metrics(split_rows: DataFrame) -> DataFrame:
    """Test error of 'tomorrow equals today' per sensor, over lagged_1d test rows with a lag."""
    lag1 = len(WEATHER_MEASURES)
    t = split_rows.where((F.col("feature_set") == "lagged_1d") & (F.col("split") == "test")).select(
        "sensor_id", "label", F.col("features")[lag1].alias("p")
    ).where(F.col("p").isNotNull())
    agg = t.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("label") - F.col("p"), 2)).alias("mse"),
        F.sum(F.pow(F.col("label") - F.col("p"), 2)).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - F.col("_sse") / F.col("_sst")
    )
    return agg.select("sensor_id", "rows", "mse", r2.alias("r2"))


def mean_baseline_mse(split_rows: DataFrame) -> DataFrame:
    """Per task, the test MSE of predicting the train mean: the bar a model must clear."""
    m = split_rows.groupBy("feature_set", "sensor_id").agg(
        F.avg(F.when(F.col("split") == "train", F.col("label"))).alias("_mean")
    )
    return (
        split_rows.where(F.col("split") == "test")
        .join(m, ["feature_set", "sensor_id"])
        .groupBy("feature_set", "sensor_id")
        .agg(F.avg(F.pow(F.col("label") - F.col("_mean"), 2)).alias("mean_mse"))
    )
