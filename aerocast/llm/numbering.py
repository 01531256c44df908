"""Positions of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.tables import stored


def numbered(rows: DataFrame, group: str, order: list[str | Column], folders: bool = False) -> DataFrame:
    """`rows` with `rank`, a row's place from 0 in the `order` of its group, and `n`, the group's rows.

    `group` must hold no nulls. The table is sorted across all tasks and stored, so no task holds a
    whole group: ranks are places within a task plus the rows of the group in earlier tasks, of
    which there is one number for each task and group. Rows equal in `order` keep the place that
    they got when they were stored. With `folders`, each group is stored in a folder of its own.
    """
    line = rows.orderBy(group, *order).withColumn("_at", F.monotonically_increasing_id())
    line = stored(line, "numbered-rows", [group] if folders else None)
    line = line.withColumn("_task", F.shiftright("_at", 33))
    spans = line.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    everyone = Window.partitionBy(group)
    before = F.coalesce(F.sum("_rows").over(everyone.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = spans.select(group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(everyone).alias("n"))
    return line.join(spans, [group, "_task"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
