"""Streaming jobs: final tables equal the batch answer, also across micro-batches and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerocast.plans import streams as PS
from aerocast.streaming import jobs as S
from compare import assert_same_rows, duck

CASES = [
    ("stream_dedup_readings", PS.stream_dedup_readings, PS.STREAM_DEDUP_READINGS_SQL, ["reading_id"]),
    ("stream_hourly_windows", PS.stream_hourly_windows, PS.STREAM_HOURLY_WINDOWS_SQL, ["sensor_id", "window_start"]),
    ("stream_weather_upsert", PS.stream_weather_upsert, PS.STREAM_WEATHER_UPSERT_SQL, ["sensor_id", "date"]),
    ("stream_features_job", PS.stream_features_job, PS.STREAM_FEATURES_SQL, ["sensor_id", "date"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf0001, name, job, sql, key):
    assert_same_rows(job(spark, sf0001), duck(sf0001, sql), key)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, job, sql, key):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), duck(odd, sql), key)


def _split_by_arrival(spark, src, dest, parts=4, order=("received_at", "reading_id")):
    """Write the rows as one file per quarter of `order`, to replay them as micro-batches."""
    df = spark.read.parquet(src)
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(*[F.expr(o) for o in order])))
    for b in range(1, parts + 1):
        folder = os.path.join(dest, f"part{b}")
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(folder)
        (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, name), os.path.join(dest, f"part{b}.parquet"))


def test_features_across_micro_batches_and_restart(spark, sf0001, scratch):
    src = os.path.join(sf0001, "station_readings.parquet")
    staged = os.path.join(scratch, "staged")
    _split_by_arrival(spark, src, staged)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out = os.path.join(scratch, "out")
    schema = spark.read.parquet(src).schema
    # Two runs over the same checkpoint: the second sees only the files that arrived since.
    for batch in (["part1", "part2"], ["part3", "part4"]):
        for p in batch:
            os.rename(os.path.join(staged, p + ".parquet"), os.path.join(incoming, p + ".parquet"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        got = S.stream_features(stream, out)
    assert_same_rows(got, duck(sf0001, PS.STREAM_FEATURES_SQL), ["sensor_id", "date"])


# Arbitrary order for the weather feed: the newest fetch must win however rows arrive.
RESTART_CASES = [
    ("stream_dedup_readings", "station_readings", ("received_at", "reading_id"),
     S.stream_dedup_readings, PS.STREAM_DEDUP_READINGS_SQL, ["reading_id"]),
    ("stream_hourly_windows", "station_readings", ("received_at", "reading_id"),
     S.stream_hourly_windows, PS.STREAM_HOURLY_WINDOWS_SQL, ["sensor_id", "window_start"]),
    ("stream_weather_upsert", "weather_days", ("xxhash64(sensor_id, date, fetched_at)",),
     S.stream_weather_upsert, PS.STREAM_WEATHER_UPSERT_SQL, ["sensor_id", "date"]),
]


@pytest.mark.parametrize("name,table,order,job,sql,key", RESTART_CASES, ids=[c[0] for c in RESTART_CASES])
def test_restart_neither_loses_nor_repeats(spark, sf0001, scratch, name, table, order, job, sql, key):
    src = os.path.join(sf0001, f"{table}.parquet")
    staged = os.path.join(scratch, "staged")
    _split_by_arrival(spark, src, staged, order=order)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out = os.path.join(scratch, "out")
    schema = spark.read.parquet(src).schema
    # Two runs over one checkpoint: the second sees only the files that arrived since.
    for batch in (["part1", "part2"], ["part3", "part4"]):
        for p in batch:
            os.rename(os.path.join(staged, p + ".parquet"), os.path.join(incoming, p + ".parquet"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        got = job(stream, out)
    expected = duck(sf0001, sql)
    assert_same_rows(got.select(*expected.columns), expected, key)


@pytest.mark.parametrize("name,job,sql,key", [c for c in CASES if "weather" not in c[0]], ids=["dedup", "hourly", "features"])
def test_newest_files_first(spark, sf0001, scratch, name, job, sql, key):
    """Rows that come months after later ones still count."""
    staged = os.path.join(scratch, "staged")
    _split_by_arrival(spark, os.path.join(sf0001, "station_readings.parquet"), staged, order=("received_at desc", "reading_id"))
    incoming, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    os.makedirs(incoming)
    schema = spark.read.parquet(os.path.join(sf0001, "station_readings.parquet")).schema
    run = {"stream_dedup_readings": S.stream_dedup_readings, "stream_hourly_windows": S.stream_hourly_windows, "stream_features_job": S.stream_features}[name]
    for i in range(1, 5):
        os.rename(os.path.join(staged, f"part{i}.parquet"), os.path.join(incoming, f"part{i}.parquet"))
        got = run(spark.readStream.schema(schema).parquet(incoming), out)
    assert_same_rows(got.drop("day"), duck(sf0001, sql), key)


def test_features_after_a_stop_between_writes(spark, sf0001, scratch, monkeypatch):
    """A batch that stored its readings but not its features repairs them when it runs again."""
    stream = lambda: S.stream_table(spark, os.path.join(sf0001, "station_readings.parquet"))
    with monkeypatch.context() as m:
        m.setattr(S, "keyed_upsert", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception, match="stopped"):
            S.stream_features(stream(), scratch)
    assert_same_rows(S.stream_features(stream(), scratch), duck(sf0001, PS.STREAM_FEATURES_SQL), ["sensor_id", "date"])


def test_features_read_a_batch_twice_and_take_odd_rows(spark, scratch):
    """One pass names the touched days, the other stores the readings."""
    at = lambda day: dt.datetime(2024, 3, day, 8)
    rows = [(1, 7, at(1), 4.0), (2, 7, at(2), 6.0), (2, 7, at(2), 6.0), (3, 7, at(2), 8.0), (4, 7, at(3), None), (5, None, at(3), 5.0), (6, 8, at(3), 1.0)]
    spark.createDataFrame(rows, "reading_id bigint, sensor_id bigint, measured_at timestamp_ntz, pm25 double").coalesce(1).write.parquet(f"{scratch}/in")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            read.add(len(b))
            yield b

    stream = S.stream_table(spark, f"{scratch}/in")
    got = S.stream_features(stream.mapInPandas(count, stream.schema), f"{scratch}/out")
    day = lambda n: dt.date(2024, 3, n)
    assert sorted((r.sensor_id, r.date, r.pm25, r.pm25_lag_1d, r.pm25_rolling_3d) for r in got.collect()) == [
        (7, day(1), 4.0, None, None), (7, day(2), 7.0, 4.0, 4.0), (8, day(3), 1.0, None, None)]
    assert read.value == 2 * len(rows)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_empty_tables(spark, sf0001, scratch, name, job, sql, key):
    for table in ("station_readings", "weather_days"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        rows.limit(0).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    got = job(spark, scratch)
    assert got.count() == 0 and got.columns == list(duck(sf0001, sql + " LIMIT 0").columns)
