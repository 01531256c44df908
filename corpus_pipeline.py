"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

`run` applies the stages in order. Each one is written to the cluster's shared folder and read
back, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.llm import toxicity
from aerocast.llm.decontamination import without_contaminated
from aerocast.llm.near_duplicates import without_near_duplicates
from aerocast.llm.queries import TOXIC_FROM
from aerocast.llm.repeated_passages import cut_repeats
from aerocast.llm.source_mixing import mixed_documents
from aerocast.llm.tables import landed, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the tagger, trained on the labelled ones, does not call toxic."""
    return toxicity.without_toxic(docs, toxicity.train_on(docs, landed(spark, sf_dir, "labels")), TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 100 bytes and more that already occurred earlier."""
    return cut_repeats(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, exact or edited."""
    return without_contaminated(docs, landed(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, with the number of words it takes from each."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_copies),
    ("source-mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the landed documents."""
    docs = landed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
