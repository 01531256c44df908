"""Sums per document over values that belong to distinct terms of the whole collection.

Texts share most of their terms, so a value is looked up per distinct term of a document. The
most used terms make up nearly all of a text; a table of them, bounded by count and length, goes
to every task. Only the rest is joined with the full table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.text import encoded

COMMON = 1 << 17  # terms sent to every task
COMMON_BYTES = 24  # longest of them, so the table stays below 8 MB
_HELD = 1 << 18  # distinct terms counted before a task hands them on

Split = Callable[[bytes], list[bytes]]


def term_counts(docs: DataFrame, split: Split, lower: bool = False) -> DataFrame:
    """(term, uses): how often each distinct term occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        emit = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["term", "uses"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(split(encoded(text.as_py(), lower)))
                if len(counts) > _HELD:
                    yield emit()
                    counts.clear()
        yield emit()

    return docs.select("text").mapInArrow(run, "term binary, uses long").groupBy("term").agg(F.sum("uses").alias("uses"))


def common_terms(table: DataFrame) -> DataFrame:
    """The most used terms of a stored `table` with `term` and `uses`: at most COMMON, none long.

    They are cut at a number of uses, counted in steps of an eighth of a power of two, so no task
    sends more than is kept.
    """
    short = table.where(F.length("term") <= COMMON_BYTES).withColumn("step", F.floor(F.log2("uses") * 8))
    total, least = 0, None
    for step, n in sorted((r[0], r[1]) for r in short.groupBy("step").count().collect())[::-1]:
        total += n
        if total > COMMON:
            break
        least = step
    return short.where(F.lit(False) if least is None else F.col("step") >= least).drop("step")


def sums_per_document(docs: DataFrame, split: Split, table: DataFrame, missing: dict[str, float], lower: bool = False) -> DataFrame:
    """(row, n_terms, one sum per value): each occurrence of a term adds the term's values.

    Args:
        docs: unique `row` and `text`.
        table: stored `term`, `uses` and the value columns, one row per term.
        missing: value columns, each with the value of a term that the table lacks.
    """
    names = list(missing)
    known = docs.sparkSession.sparkContext.broadcast(common_terms(table).select("term", *(F.col(c).cast("double") for c in names)).toArrow())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, *columns = known.value.columns
        place = {term: i for i, term in enumerate(terms.to_pylist())}.get
        values = np.stack([c.to_numpy() for c in columns])
        for batch in batches:
            rows, terms, uses, n_terms, sums = [], [], [], [], [[] for _ in names]
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split(encoded(text.as_py(), lower))
                own = Counter(words)
                at = np.fromiter(map(place, own, repeat(-1)), np.int64, len(own))
                n = np.fromiter(own.values(), np.int64, len(own))
                total = (values[:, at[at >= 0]] * n[at >= 0]).sum(axis=1).tolist()
                open_ = (at < 0).tolist()
                rows += [row] * sum(open_)
                terms += compress(own, open_)
                uses += n[at < 0].tolist()
                n_terms += [0] * (len(rows) - len(n_terms))
                # The sums so far travel with a term that no text holds.
                for column, v in zip(sums, total):
                    column.extend([0.0] * (len(rows) - len(column))), column.append(v)
                rows.append(row), terms.append(b"  \n%d" % row), uses.append(0), n_terms.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(terms, pa.binary()), pa.array(uses, pa.int64()), pa.array(n_terms, pa.int64()), *(pa.array(s, pa.float64()) for s in sums)],
                ["row", "term", "n", "n_terms", *(f"sum_{c}" for c in names)],
            )

    schema = "row long, term binary, n long, n_terms long, " + ", ".join(f"sum_{c} double" for c in names)
    open_terms = docs.select("row", "text").mapInArrow(run, schema)
    value = lambda c: F.sum(F.col(f"sum_{c}") + F.col("n") * F.coalesce(F.col(c).cast("double"), F.lit(missing[c]))).alias(c)
    return open_terms.join(table.select("term", *names), "term", "left").groupBy("row").agg(F.sum("n_terms").alias("n_terms"), *map(value, names))
