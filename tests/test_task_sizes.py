"""Work on raw readings is dealt over more tasks where there is more of it."""

from pyspark.sql import functions as F

from aerocast.operators import features as FE
from aerocast.operators import forecast as FC
from aerocast.operators import readings as R
from aerocast.plans import features as PF
from aerocast.plans import forecast as PC
from aerocast.streaming import jobs as S


def landed(spark, splits):
    """Readings made up for the test, in as many splits as a file of some size would have."""
    return spark.range(0, 480, 1, splits).select(
        F.col("id").alias("reading_id"), (F.col("id") % 5).alias("sensor_id"), F.lit(4.0).alias("pm25"),
        F.expr("timestamp_ntz '2024-03-01 08:00:00' + make_dt_interval(id div 5)").alias("measured_at"),
    )


def test_daily_values_use_more_tasks_for_more_input(spark):
    tasks = {}
    for splits in (1, 6):
        series = R.daily_series(landed(spark, splits))
        tasks[splits] = series.rdd.getNumPartitions()
        assert series.count() == 480
    assert tasks[6] == 6 * tasks[1]


def test_stored_readings_of_a_stream_use_more_tasks_for_more_input(spark, scratch, monkeypatch):
    tasks, spread = [], S.spread_with_input
    monkeypatch.setattr(S, "spread_with_input", lambda df, *keys: tasks.append(spread(df, *keys)) or tasks[-1])
    for splits in (1, 6):
        batch = landed(spark, splits).withColumn("day", F.to_date("measured_at"))
        assert len(S._append_new(batch.where("reading_id < 20"), f"{scratch}/{splits}", "day")) == 4
    assert tasks[1].rdd.getNumPartitions() == 6 * tasks[0].rdd.getNumPartitions()


def test_features_keep_the_daily_values_they_read_twice(spark, sf0001, monkeypatch):
    read, features = [], FE.air_quality_features
    monkeypatch.setattr(FE, "air_quality_features", lambda series, edges: read.append(series) or features(series, edges))
    PF.build_features(spark, sf0001)
    assert read[0].is_cached


def test_stored_forecasts_are_dealt_over_more_tasks_for_more_input(spark, sf0001, monkeypatch):
    tasks, latest = {}, FC.latest_issue
    monkeypatch.setattr(FC, "latest_issue", lambda stored: tasks.update({splits: stored.rdd.getNumPartitions()}) or latest(stored))
    read = PC.read_table
    for splits in (1, 6):
        monkeypatch.setattr(PC, "read_table", lambda *args: read(*args).repartition(splits))
        PC.forecast_error_by_lead(spark, sf0001)
    assert tasks[6] == 6 * tasks[1]
