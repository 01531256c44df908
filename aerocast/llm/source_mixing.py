"""Mixing the sources of a collection to target weights.

Every source is a stream: its documents in a shuffled order, read again from the start when it is
used up, and cut into blocks of equally many words. A schedule of slots says which source gives
the next block. Slot i lies at the fractional part of i times the golden ratio on a line that the
sources share by weight, so every stretch of the schedule comes close to the weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.tables import stored

BLOCK = 512  # words
GOLDEN = (math.sqrt(5) - 1) / 2
_CHUNK = 1 << 12  # documents or slots, about, that one window function sorts
_CELLS = 1 << 10  # equal parts of the line by which slots find their source


def _running(df: DataFrame, by: str, chunk: str, order: list[str], amount: Column) -> DataFrame:
    """`df` with `before`, the sum of `amount` over earlier rows of the same `by`.

    Sums run inside a chunk and over the totals of earlier chunks, so no task sorts a whole group.
    """
    df = df.withColumn("_amount", amount)
    totals = df.groupBy(by, chunk).agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(by, chunk, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(by, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    return sums.join(totals, [by, chunk]).withColumn("before", F.col("_earlier") + F.col("_inside")).drop("_amount", "_inside", "_earlier")


def cyclic_weight(cycle: int = 3) -> Column:
    """Weights 1, 2, ... `cycle`, 1, ... over the sources in code point order, null last."""
    return (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1


def source_targets(sizes: DataFrame, weight: Column, most: int = 3) -> DataFrame:
    """(key, source_size, target) per source: words it gives to a mix as large as all sources together.

    Targets follow the weights but stop at `most` times a source's size; the others share what is
    left by weight. In order of the size that a source has for its weight, the first that its share
    does not fill decides the share of all after it.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    room = F.col("source_size") * most
    order = Window.orderBy(room / F.col("weight"), "key")
    earlier, everyone = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = (F.sum("source_size").over(everyone) - F.coalesce(F.sum(room).over(earlier), F.lit(0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    shares = sources.withColumn("share", share).withColumn("place", F.row_number().over(order))
    shares = shares.withColumn("free", F.when(F.col("share") * F.col("weight") <= room, F.struct("place", "share")))
    final = F.min("free").over(everyone)["share"]
    target = F.when(F.col("place") < F.min("free").over(everyone)["place"], room.cast("double")).otherwise(final * F.col("weight"))
    return shares.select("key", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def schedule(sources: DataFrame) -> DataFrame:
    """(slot, key, rank): the source of each slot, and how many slots it had before.

    Args:
        sources: stored `key` and `slots`, the number of slots that each source must get.

    The line holds each source as often as it must come. Slots beyond a source's number fall away
    and the few that others then lack follow at the end.
    """
    spark = sources.sparkSession
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    if not total:
        return sources.select(F.lit(0).cast("long").alias("slot"), "key", F.lit(0).cast("long").alias("rank")).limit(0)
    ends = sources.withColumn("end", F.sum("slots").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)) / total)
    ends = ends.select("key", "slots", "end", (F.col("end") - F.col("slots") / total).alias("start"))
    cells = ends.withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") * _CELLS), F.floor(F.col("end") * _CELLS))))
    points = spark.range(total).select(F.col("id").alias("slot"), F.pmod(F.col("id") * GOLDEN, F.lit(1.0)).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell")
        .where((F.col("point") >= F.col("start")) & (F.col("point") < F.col("end")))
        .select("slot", "key", "slots", F.floor(F.col("slot") / _CHUNK).alias("chunk"))
    )
    ranked = _running(drawn, "key", "chunk", ["slot"], F.lit(1)).select("slot", "key", F.col("before").alias("rank"), "slots")
    got = ranked.groupBy("key").agg(F.count("*").alias("got"))
    late = sources.join(got, "key", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
    late = late.withColumn("rank", F.explode(F.sequence("got", F.col("slots") - 1)))
    return ranked.where("rank < slots").select("slot", "key", "rank").unionByName(
        late.select((F.col("rank") - F.col("got") + total).alias("slot"), "key", "rank")
    )


def document_order(seed: int = 0, docs: DataFrame | None = None) -> Column:
    """A document's place in the shuffled order of its source; columns of `docs`, if given."""
    return F.xxhash64(F.lit(seed), *[c if docs is None else docs[c] for c in ("doc_id", "text")])


def mix_reads(docs: DataFrame, weight: Column | None = None, most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: which words of which document each slot of the schedule reads.

    Args:
        docs: `doc_id`, `text` and `source`; other columns are ignored.
        weight: a source's weight as a window expression over the table of sources; by default
            `cyclic_weight()`.
        most: times that a source may be read.
        seed: of the order in which documents follow one another.

    Returns doc_id, source, size (words), source_size, target, order, by which `document_order(seed)`
    finds the document, and for each of its reads slot, start and stop, its words from start up to
    stop. In order of slot and `order` the reads are the mixed stream. Parts of a document that no
    slot reads give rows with nulls there, so each document has a row. Texts without words, null ones included, have size 0 and are never
    read. A null source is a source of its own. Rows equal in doc_id, source and text are one document.
    """
    key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-"))
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", key.alias("key"), words.alias("size"), document_order(seed).alias("order"))
    sizes = stored(rows.distinct(), "document-sizes")
    targets = source_targets(sizes, cyclic_weight() if weight is None else weight, most)
    blocks, rest = F.ceil(F.col("source_size") / BLOCK), F.ceil("target") % F.col("source_size")
    sources = targets.withColumn("blocks", blocks).withColumn("rest", F.when(F.col("source_size") > 0, rest).otherwise(0))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.ceil("target") / F.col("source_size"))).otherwise(0)
    sources = stored(sources.withColumn("slots", (rounds * F.col("blocks") + F.ceil(F.col("rest") / BLOCK)).cast("long")), "source-targets")

    # The last slot of a source may end inside its block.
    slots = schedule(sources.select("key", "slots")).join(sources.drop("target"), "key")
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0)
    drawn = slots.select(
        "slot", "key", (F.col("rank") % F.col("blocks")).alias("block"),
        F.when(last, F.col("rest")).otherwise(F.least((F.col("rank") % F.col("blocks") + 1) * BLOCK, "source_size")).alias("end"),
    )
    bits = max(0, math.ceil(math.log2(max(1, sizes.count()) / _CHUNK)))
    chunked = sizes.withColumn("chunk", F.shiftrightunsigned("order", 64 - bits) if bits else F.lit(0))
    placed = _running(chunked, "key", "chunk", ["order", "doc_id"], F.col("size")).drop("chunk")
    # A document without words lies in no block, so no slot finds it.
    first, final = F.floor(F.col("before") / BLOCK), F.floor((F.col("before") + F.col("size") - 1) / BLOCK)
    spans = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, final))))
    start = F.greatest(F.col("block") * BLOCK - F.col("before"), F.lit(0))
    stop = F.least(F.col("end") - F.col("before"), "size")
    read = spans.join(drawn, ["key", "block"], "left").withColumn("start", start).withColumn("stop", stop)
    document = ["key", "order", "doc_id", "source", "size"]
    # The end of a source's last slot may come before a document of its block.
    found = F.col("slot").isNotNull() & (F.col("stop") > F.col("start"))
    reads = read.select(*document, *[F.when(found, F.col(c)).alias(c) for c in ("slot", "start", "stop")])
    return reads.join(sources.select("key", "source_size", "target"), "key").drop("key")


def mix_sources(docs: DataFrame, weight: Column | None = None, most: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of the whole collection's size takes.

    Returns one row per distinct document of `mix_reads`, which has the same arguments: doc_id, source,
    size, source_size, target, order, taken (words, repeats counted) and reads, an array of (slot,
    start, stop) in order of slot. A source gives exactly its target, rounded up to a whole word.
    """
    document = ["doc_id", "source", "size", "source_size", "target", "order"]
    read = F.when(F.col("slot").isNotNull(), F.struct("slot", "start", "stop"))
    taken = F.coalesce(F.sum(F.col("stop") - F.col("start")), F.lit(0)).alias("taken")
    return mix_reads(docs, weight, most, seed).groupBy(*document).agg(taken, F.sort_array(F.collect_list(read)).alias("reads"))


def mixed_documents(docs: DataFrame, weight: Column | None = None, most: int = 3, seed: int = 0) -> DataFrame:
    """The documents that a mix takes, all columns as they are, with `taken`, the words it takes from
    each, repeats counted, and `reads`, the slots of the mix that take them. Columns of these names
    are replaced."""
    mix = mix_sources(docs, weight, most, seed).where("taken > 0").select(F.col("order"), "taken", "reads").dropDuplicates(["order"])
    docs = docs.drop("taken", "reads")
    return docs.join(mix, document_order(seed, docs) == mix["order"]).select(*[docs[f"`{c}`"] for c in docs.columns], mix["taken"], mix["reads"])
