"""Reading document tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.session import join_path, work_dir
from aerocast.sources.sinks import write_table


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """`df` written once to the shared folder and read back, so that nothing before it runs again."""
    return write_table(df, work_dir(df.sparkSession, name), partition_by)


def in_batches(df: DataFrame, schema: str, convert: Callable[[dict[str, list]], dict]) -> DataFrame:
    """Run `convert` on Arrow batches of `df`: columns as Python lists in, columns as lists or arrays out."""
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(target)
        for batch in batches:
            made = convert(batch.to_pydict())
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type, from_pandas=False) for f in out], schema=out)

    return df.mapInArrow(run, target)


def filtered(docs: DataFrame, keep: Callable[[list], list]) -> DataFrame:
    """The rows of `docs`, all columns as they are, for whose texts `keep` gives true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_part(key: str, parts: int) -> F.Column:
    """Remainder of the CRC-32 of a document number's text: a stable split into `parts`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def as_signed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return np.asarray(h, np.uint64).view(np.int64)


def identified(docs: DataFrame, others: bool = False) -> DataFrame:
    """(row, doc_id, text): every distinct document with a number of its own, in order of doc_id.

    Normally that number is doc_id itself. Only where doc_ids are missing or repeated are the
    documents sorted by doc_id (nulls last) and text and numbered in that order; rows equal in both
    columns then count as one document. With `others`, every row counts, and its other columns come
    along as one struct of that name.
    """
    if others:
        rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
        docs = docs.select("doc_id", "text", F.struct(*(rest or [F.lit(0).alias("_")])).alias("others"))
    else:
        docs = docs.select("doc_id", "text")
    more = ["others"] if others else []
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias("row"), "doc_id", "text", *more)
    ordered = (docs if others else docs.distinct()).orderBy(F.col("doc_id").asc_nulls_last(), "text")
    return stored(ordered.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", *more), "numbered-documents")


def balanced_sample(rows: DataFrame, by: str, key: str, most: int) -> DataFrame:
    """About `most` rows for each value of `by`, which has few values; all rows of smaller groups.

    Rows are chosen by a hash of `key`, so reruns and other partitionings choose the same ones.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(by).eqNullSafe(F.lit(value)), F.lit(most / n)).otherwise(share)
    return rows.where(F.xxhash64(F.lit("sample"), key).bitwiseAND(F.lit((1 << 31) - 1)) < share * (1 << 31))
