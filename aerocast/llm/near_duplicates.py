"""Near-duplicate documents by circulant MinHash with exact verification.

One permutation scatters a text's word shingles over a fixed universe; a second one, shifted
circularly by one place per coordinate, gives the whole signature, since the values of all
shifts lie next to each other in the stored permutation. Bands of equal coordinates propose
candidates and full shingle sets confirm them.

Groups of copies never become all their pairs:

- texts with equal shingle sets form one class and take part once;
- each band bucket compares its members with one hub, its smallest document;
- two members can still be linked when one of them is not yet in the hub's component. What each
  keeps of the hub and adds to it bounds what they can have in common, and only pairs that the
  bounds leave open are compared.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.components import components
from aerocast.llm.tables import as_signed, in_batches, stored
from aerocast.llm.text import encoded, mixed, shingle_hashes, word_hashes

UNIVERSE = 1 << 22  # places that shingles are scattered over; candidates only, sets stay exact
BAND = 4  # equal coordinates that make a candidate
BANDS = 24  # at a similarity of 0.8 a pair shares no band in 3 of 1,000,000 cases
_ROWS = 1 << 13  # shingles looked up at a time; bounds the memory of very long texts


@functools.cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    scatter = rng.permutation(UNIVERSE).astype(np.uint32)
    order = rng.permutation(UNIVERSE).astype(np.uint32)
    circle = np.concatenate([order, order[: BAND * BANDS]])
    return scatter, np.lib.stride_tricks.sliding_window_view(circle, BAND * BANDS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty set of shingle hashes."""
    scatter, shifted = _permutations()
    places = scatter[shingles >> np.uint64(64 - 22)]
    low = [shifted[places[i : i + _ROWS]].min(axis=0) for i in range(0, len(places), _ROWS)]
    return np.min(low, axis=0)


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def shingle_set(text: str | None, words: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(encoded(text, lower=True)), words))


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, two hashes that name its shingle set, and its band keys."""

    def convert(columns: dict) -> dict:
        out = {"doc_id": columns["doc_id"], "n_shingles": [], "set_1": [], "set_2": [], "bands": []}
        for text in columns["text"]:
            s = shingle_set(text, words)
            out["n_shingles"].append(len(s))
            out["set_1"].append(int(as_signed(mixed(s).sum(keepdims=True))[0]) if len(s) else 0)
            out["set_2"].append(int(as_signed(mixed(~s).sum(keepdims=True))[0]) if len(s) else 0)
            out["bands"].append(as_signed(band_keys(signature(s))) if len(s) else None)
        return out

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles bigint, set_1 bigint, set_2 bigint, bands array<bigint>"
    return in_batches(docs.select("doc_id", "text"), schema, convert)


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each pair of documents with the sizes of both shingle sets and of their intersection.

    `added` holds shingles of b that a lacks: as many, in order of their hashes, as it takes to
    share one with every set that is linked to b and shares one at all. A linked set has
    `percent` % of b's shingles in common, of which at most `common` can come from a.
    """
    both = (
        pairs.select("a", "b")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    )

    def convert(columns: dict) -> dict:
        out = {"a": columns["a"], "b": columns["b"], "size_a": [], "size_b": [], "common": [], "added": []}
        known = (None, None)
        for x, y in zip(columns["text_a"], columns["text_b"]):
            if x != known[0]:
                known = (x, shingle_set(x, words))
            one, two = known[1], shingle_set(y, words)
            own = np.setdiff1d(two, one, assume_unique=True)
            common = len(two) - len(own)
            shared = max(1, -(-percent * len(two) // 100) - common)
            out["size_a"].append(len(one)), out["size_b"].append(len(two)), out["common"].append(common)
            out["added"].append(as_signed(own[: max(0, len(own) - shared + 1)]))
        return out

    kind = dict(pairs.dtypes)["a"]
    return in_batches(both, f"a {kind}, b {kind}, size_a bigint, size_b bigint, common bigint, added array<bigint>", convert)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under "shares at least `percent` % of its shingles".

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        words: words per shingle. A shorter text is one shingle.
        percent: least Jaccard similarity of a link, in whole percent.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id). Texts that are null,
    empty or blank have no shingles and are linked with nothing. Repeated rows give repeated
    results. Different texts under one doc_id count as linked. A null doc_id has a null component
    and is kept, as no row can stand for it.
    """
    described = stored(_described(docs, words), "shingle-sets")
    classes = stored(
        described.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("set_1", "set_2")
        .agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
        "shingle-classes",
    )
    members = classes.select("member", "size", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("member").alias("hub"), F.max("member").alias("last")).where("hub < last").drop("last")
    crowded = stored(members.join(hubs, "bucket"), "band-buckets")

    candidates = crowded.select(F.col("member").alias("doc_id")).distinct()
    texts = stored(docs.select("doc_id", "text").join(candidates, "doc_id").distinct(), "candidate-texts")
    spokes = crowded.where("member > hub").select(F.col("hub").alias("a"), F.col("member").alias("b")).distinct()
    measured = stored(_compared(spokes, texts, words, percent), "hub-similarities")
    linked = F.col("common") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("common")) * percent
    one_id = (
        described.where("doc_id is not null and n_shingles > 0").select("doc_id", "set_1", "set_2")
        .join(classes.select("set_1", "set_2", "member"), ["set_1", "set_2"]).where("doc_id != member")
        .select(F.col("member").alias("a"), F.col("doc_id").alias("b"))
    )
    groups = stored(components(measured.where(linked).select("a", "b")), "hub-components")

    rest = stored(_unsettled(measured, groups, percent), "open-pairs")
    more = _compared(rest, texts, words, percent).where(linked).select("a", "b")
    star = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    final = stored(components(star.unionByName(more).unionByName(one_id)), "near-duplicate-components")
    return (
        described.select("doc_id", "n_shingles")
        .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _unsettled(measured: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs around one hub that the comparisons with it leave open.

    x is not in the component that most of the hub's members are in, y is in another one than x.
    The hub shares c(x) and c(y) shingles with them. Without a shingle that both add to the hub's,
    they have at most min(c(x), c(y)) in common; only where that can reach the link are all pairs
    looked at, and everywhere else an added shingle must bring them together. A pair with several
    hubs is judged at the smallest.
    """
    named = groups.select(F.col("node").alias("member"), F.col("component").alias("own_part"))
    around = (
        measured.select(F.col("a").alias("hub"), F.col("b").alias("member"), F.col("size_b").alias("size"), "common", "added")
        .join(named, "member", "left")
        .withColumn("part", F.coalesce("own_part", "member"))
    )
    parts = around.groupBy("hub", "part").count().groupBy("hub").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"))
    split = parts.where("parts > 1").select("hub", "main")
    # A member has at most one hub per band.
    hubs = measured.groupBy(F.col("b").alias("member")).agg(F.collect_set("a").alias("hubs"))
    y = stored(
        around.join(split, "hub").join(hubs, "member")
        .select("hub", "member", "size", "common", "added", "part", "hubs", (F.col("part") != F.col("main")).alias("apart")),
        "open-hubs",
    )
    x = y.where("apart").select("hub", *[F.col(c).alias(f"x_{c}") for c in ("member", "size", "common", "added", "part", "hubs")])
    pair = [F.least("x_member", "member").alias("a"), F.greatest("x_member", "member").alias("b")]

    def possible(common: F.Column) -> F.Column:
        return common * 100 >= (F.col("x_size") + F.col("size") - common) * percent

    differ = (F.col("x_part") != F.col("part")) & (F.array_min(F.array_intersect("x_hubs", "hubs")) == F.col("hub"))
    kept_only = x.drop("x_added").join(y.drop("added"), "hub").where(differ & possible(F.least("x_common", "common"))).select(*pair)
    meeting = (
        x.withColumn("shingle", F.explode("x_added")).drop("x_added")
        .join(y.withColumn("shingle", F.explode("added")).drop("added"), ["hub", "shingle"])
        .where(differ & possible(F.least("x_size", "size")))
        .select(*pair)
    )
    return kept_only.unionByName(meeting).distinct()


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs`, all columns as they are, with one document of each near-duplicate component.

    The smallest doc_id stays, and of several rows under it the first by text. Rows without a doc_id
    stay.
    """
    found = near_duplicates(docs, words, percent)
    kept = docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    first = Window.partitionBy("doc_id").orderBy("text")
    numbered = kept.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("document"), F.row_number().over(first).alias("number"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(numbered.where("number = 1").select("document.*"))
