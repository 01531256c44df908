"""Table writers: plain partitioned writes, keyed upserts and reject sinks.

Tables are plain Parquet partitioned by month (never by sensor, which would make
millions of tiny folders). A keyed upsert rewrites only the months its input
touches. It writes the merged months to a staging folder beside the table first and
then swaps them in, so a job never overwrites files it is still reading. A staging
folder that is complete is a promise: if the writer stops during the swap, the next
one to read or write the table through this module carries the swap out again, and
no row is lost. One writer per table at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aerocast.session import join_path

MONTH = "month"


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumn(MONTH, F.trunc(F.col(date_col), "month"))


def by_folder(df: DataFrame, column: str) -> DataFrame:
    """`df` dealt out by the column that names its folders, so that few tasks write to each folder.

    Rows of a value too large for one task are split among several by adaptive execution.
    """
    return df.hint("rebalance", F.col(column))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet and return the stored table, which also cuts the lineage."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # The written schema, so an empty table (no files to infer from) reads back too.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, after any swap that a stopped upsert left unfinished; None if there is none."""
    _finish_swap(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _file_system(spark: SparkSession, path: str):
    """The file system of `path` and a function that makes its paths."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def _staging(path: str) -> str:
    return path.rstrip("/") + "_staging"


def _finish_swap(spark: SparkSession, path: str) -> None:
    """Swap in months that an upsert had staged completely when it stopped.

    Their staging folder stays, marked as applied, because another run made it.
    """
    files, make = _file_system(spark, path)
    if not files.exists(make(_staging(path))):
        return
    for status in files.listStatus(make(_staging(path))):
        folder = status.getPath().toString()
        if files.exists(make(join_path(folder, "_SUCCESS"))) and not files.exists(make(join_path(folder, "_APPLIED"))):
            _swap_in(spark, folder, path)
            files.create(make(join_path(folder, "_APPLIED"))).close()


def _swap_in(spark: SparkSession, staged: str, path: str) -> None:
    """Replace the months of the table at `path` that the folder `staged` holds; again is the same as once."""
    rows = spark.read.parquet(staged)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def keyed_upsert(incoming: DataFrame, path: str, keys: list[str], date_col: str = "date",
                 prefer: list[str] | None = None, unique: bool = False) -> DataFrame:
    """Merge `incoming` into the month-partitioned table at `path` by `keys`.

    Without `prefer`, an incoming row replaces the stored row with the same key.
    With `prefer`, the row with the greatest (prefer...) tuple wins whether stored or
    incoming, nulls losing; so applying rows in any order, or twice, gives the same
    table. `unique` says that `incoming` was checked to hold each key once, so a first
    load need not bring the rows of a key together. Returns the stored table.
    """
    spark = incoming.sparkSession
    new = with_month(incoming, date_col)
    cols = new.columns
    stored = read_if_exists(spark, path)
    if stored is not None and incoming.isEmpty():
        return stored
    if stored is None:
        merged = _pick(new.withColumn("_src", F.lit(1)), keys, prefer, unique)
        # The written schema, so an empty first load reads back too.
        return write_table(by_folder(merged.select(*cols), MONTH), path, partition_by=[MONTH])

    # The months an input touches are bounded by its calendar span, not its volume,
    # so they are fetched as literals and prune the stored table's partitions.
    months = [r[0] for r in new.select(MONTH).distinct().collect()]
    old = stored.where(F.col(MONTH).isin(months))
    both = old.select(*cols).withColumn("_src", F.lit(0)).unionByName(new.withColumn("_src", F.lit(1)))
    merged = _pick(both, keys, prefer).select(*cols)
    staged = join_path(_staging(path), uuid.uuid4().hex)
    by_folder(merged, MONTH).write.partitionBy(MONTH).parquet(staged)
    _swap_in(spark, staged, path)
    files, make = _file_system(spark, staged)
    files.delete(make(staged), True)
    return spark.read.parquet(path)


def _pick(df: DataFrame, keys: list[str], prefer: list[str] | None, unique: bool = False) -> DataFrame:
    if unique:
        return df.drop("_src")
    order = [F.col(c).desc_nulls_last() for c in (prefer or [])] + [F.col("_src").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_src")


def append_version(rows: DataFrame, path: str, version_col: str, partition_by: list[str] | None = None) -> tuple[int, DataFrame]:
    """Append `rows` as the next numbered version of the table at `path`.

    Each version is its own partition and is never rewritten, so earlier versions
    stay readable as they were. Returns the version and its stored rows.
    """
    spark = rows.sparkSession
    stored = read_if_exists(spark, path)
    version = 1 if stored is None else (stored.agg(F.max(version_col)).first()[0] or 0) + 1
    (
        rows.withColumn(version_col, F.lit(version).cast("int"))
        .write.mode("append")
        .partitionBy(*(partition_by or []), version_col)
        .parquet(path)
    )
    return version, spark.read.parquet(path).where(F.col(version_col) == version)


def write_rejects(rejects: DataFrame, path: str, reason_col: str = "reason") -> DataFrame:
    """Keep rejected rows apart, one folder per run and reason; returns this run's.

    Earlier runs stay under their own `run`, so a reason that no longer occurs is not read as current.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return write_table(rejects, join_path(path, f"run={run}"), partition_by=[reason_col])
