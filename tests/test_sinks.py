"""Keyed upserts that are stopped half-way, on small rows made up for the tests."""

import datetime as dt
import os

import pytest

import aerocast.sources.sinks as sinks
from aerocast.plans import jobs

SCHEMA = "sensor_id long, date date, v int"


def month(m, v, sensors=(1, 2)):
    return [(s, dt.date(2024, m, 5), v) for s in sensors]


def rows(table):
    return sorted((r.sensor_id, r.date, r.v) for r in table.collect())


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop", ["before the swap", "with a month gone", "after the swap"])
def test_a_stopped_upsert_loses_no_row(spark, scratch, monkeypatch, stop):
    path = os.path.join(scratch, "table")
    sinks.keyed_upsert(spark.createDataFrame(month(1, 1) + month(2, 1) + month(3, 1), SCHEMA), path, ["sensor_id", "date"])
    swap = sinks._swap_in

    def stopped(session, staged, target):
        if stop == "after the swap":
            swap(session, staged, target)
        if stop == "with a month gone":
            os.rename(os.path.join(target, "month=2024-02-01"), os.path.join(scratch, "gone"))
        raise Stopped

    monkeypatch.setattr(sinks, "_swap_in", stopped)
    with pytest.raises(Stopped):
        sinks.keyed_upsert(spark.createDataFrame(month(1, 2, [1]) + month(2, 2, [2]), SCHEMA), path, ["sensor_id", "date"])
    monkeypatch.setattr(sinks, "_swap_in", swap)
    expected = sorted(month(1, 2, [1]) + month(1, 1, [2]) + month(2, 1, [1]) + month(2, 2, [2]) + month(3, 1))
    assert rows(sinks.read_if_exists(spark, path)) == expected
    # A later upsert is not undone by the folder that the stopped one left.
    sinks.keyed_upsert(spark.createDataFrame(month(2, 3), SCHEMA), path, ["sensor_id", "date"])
    assert rows(sinks.read_if_exists(spark, path)) == sorted([r for r in expected if r[1].month != 2] + month(2, 3))


def test_an_upsert_leaves_few_files_and_no_copy(spark, scratch):
    path = os.path.join(scratch, "table")
    first = spark.createDataFrame([r for m in (1, 2) for r in month(m, 1, range(200))], SCHEMA).repartition(8)
    for _ in range(2):
        table = sinks.keyed_upsert(first, path, ["sensor_id", "date"])
        assert table.count() == 400
        assert len(table.inputFiles()) <= 4
    assert os.listdir(path + "_staging") == []


def test_backfill_shuffles_checked_rows_once_for_its_tables(spark, sf0001, scratch, monkeypatch):
    """The unique-key rules have passed by then, so rows move only to the months that they are stored in."""
    plans, write = {}, sinks.write_table
    monkeypatch.setattr(sinks, "write_table", lambda df, path, **how: plans.update({os.path.basename(path): df._jdf.queryExecution().executedPlan().toString()}) or write(df, path, **how))
    jobs.backfill_job(spark, sf0001, scratch)
    assert [plans[name].count("Exchange ") for name in ("weather", "air_quality")] == [1, 1]


def test_unique_rows_still_replace_stored_ones(spark, scratch):
    path = os.path.join(scratch, "table")
    for v in (1, 2):
        sinks.keyed_upsert(spark.createDataFrame(month(v, v) + month(3, v), SCHEMA), path, ["sensor_id", "date"], unique=True)
    assert rows(sinks.read_if_exists(spark, path)) == sorted(month(1, 1) + month(2, 2) + month(3, 2))
