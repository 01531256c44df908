"""The document operators over whole landed tables, one function (spark, data_dir) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm import language_id, toxicity
from aerocast.llm.decontamination import contaminated
from aerocast.llm.licence_scan import scan_licences
from aerocast.llm.near_duplicates import near_duplicates
from aerocast.llm.quality_rules import CURRENT, ablations, passes, rule_ledger
from aerocast.llm.repeated_passages import remove_repeats
from aerocast.llm.resharding import reshard
from aerocast.llm.source_mixing import mix_sources
from aerocast.llm.tables import document_part, landed, stored
from aerocast.llm.token_counts import count_tokens

TOXIC_FROM = 0.3  # score from which on a document counts as toxic


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of each document under an 80 % overlap of its two-word shingles."""
    return near_duplicates(landed(spark, data_dir, "documents"), words=2, percent=80)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document under the vocabulary in $TOKENIZER_DIR."""
    return count_tokens(landed(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each document."""
    return scan_licences(landed(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that 100-byte strings repeat from earlier text, and a digest of the rest."""
    cut = remove_repeats(landed(spark, data_dir, "documents"), length=100)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of each document and the verdicts of the base and the current policy, from a stored ledger."""
    ledger = stored(rule_ledger(landed(spark, data_dir, "documents")), "quality-ledger")
    verdicts = ledger.withColumn("base_failed", ~passes("base")).withColumn("kept", passes(CURRENT))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def quality_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that each rule of each policy removes, and those that would stay without it."""
    return ablations(stored(rule_ledger(landed(spark, data_dir, "documents")), "quality-ledger"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the share of it that they hold."""
    return contaminated(landed(spark, data_dir, "documents"), landed(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs, labels = landed(spark, data_dir, "documents"), landed(spark, data_dir, "labels")
    # Labels of held-out documents must not even decide which others are drawn for training.
    known = document_part("doc_id", 4) != 2
    model = toxicity.train_on(docs.where(known), labels.where(known))
    scored = toxicity.tag_toxicity(docs, model)
    return scored.select(
        "doc_id", (document_part("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by weights 1, 2, 3 over the sources takes from each document, and the slots that read it."""
    return mix_sources(landed(spark, data_dir, "documents")).drop("order")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of those whose language is known."""
    docs = landed(spark, data_dir, "documents")
    network = language_id.train_on(docs.where(document_part("doc_id", 4) != 2))
    found = language_id.identify_languages(docs, network)
    return found.select("doc_id", (document_part("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def resharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place of each document once the files it landed in are made shards of equal size."""
    docs = landed(spark, data_dir, "documents").select("*", F.col("_metadata.file_path").alias("_file"))
    text = F.coalesce("text", F.lit(""))
    return reshard(docs, shards, current="_file").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
