"""Benchmark items inside training documents, exact, edited or paraphrased.

Rare pairs of neighbouring words are the seeds that lead from an item to the passages that may hold
it; a Smith-Waterman alignment of their words then says how much of the item a passage holds, with
changed, missing and added words. Every such change lowers the score by one and parts the matching
words at most once, so an alignment of score s holds at least s - 1 of the item's pairs. An item
with n pairs therefore needs only its n - s + 2 rarest as seeds: no passage that reaches the score
lacks all of them. With a few seeds more, it must hold a few more too, which rules out chance hits.

Items and passages meet in joins. Tasks hold a bitmap of fixed size over the items' pairs, which
keeps all other pairs of the documents out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocast.llm.tables import as_signed, in_batches, stored
from aerocast.llm.text import encoded, shingle_hashes, word_hashes

SHORTEST = 3  # words of the shortest item that is looked for inside texts; a shorter one must be the whole text
EVIDENCE = 8  # least alignment score; fewer words in a row are common phrases in any text
PART = 128  # words of an item that are aligned together; longer items are searched in parts
SPARE = 3  # seeds beyond those that every copy needs one of
MISMATCH = GAP = 1.0  # costs; a matching word scores 1
_TOGETHER = 512  # alignments computed at a time
_STRETCH = 512  # words of a text from which on a new stretch begins; each goes on for two parts more
_MARK_BITS = 24  # of a pair's hash that the bitmap knows: 2 MB for any number of items


# ASCII punctuation separates words, so copies with other marks or decorations match.
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def _words(text: str | None) -> np.ndarray:
    """Hashes of a text's words without case and punctuation."""
    return word_hashes(encoded(text and text.lower()).translate(_PLAIN))


def needed_score(sizes: np.ndarray, least: float) -> np.ndarray:
    """Alignment score from which on a text holds a part of so many words.

    An item of up to EVIDENCE words must be there whole: with one word changed it is another question.
    """
    return np.maximum(least * sizes, np.minimum(EVIDENCE, sizes))


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its passage, and where it ends in the passage."""
    rows, columns = max(map(len, items)), max(map(len, passages))
    # Fillers match neither a word nor each other.
    a, b = np.zeros((len(items), rows), np.uint64), np.ones((len(items), columns), np.uint64)
    for i, (x, y) in enumerate(zip(items, passages)):
        a[i, : len(x)], b[i, : len(y)] = x, y
    slide = GAP * np.arange(columns + 1)
    above = np.zeros((len(items), columns + 1))
    best, end = np.zeros(len(items)), np.zeros(len(items), np.int64)
    for r in range(rows):
        now = np.zeros_like(above)
        now[:, 1:] = np.maximum(above[:, :-1] + np.where(a[:, r, None] == b, 1.0, -MISMATCH), above[:, 1:] - GAP)
        # Gaps along the passage: the best earlier cell less the way from it.
        above = np.maximum(np.maximum.accumulate(now + slide, axis=1) - slide, 0)
        top = above.argmax(axis=1)
        value = above[np.arange(len(items)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best, end


def item_parts(benchmark: DataFrame, least: float) -> DataFrame:
    """(part, item_id, needed, item, pairs): the items in parts of up to PART words, stored.

    `needed` is the alignment score from which on a part counts as held, `item` its word hashes as
    bytes and `pairs` the hashes of its neighbouring words.
    """

    def cut(columns: dict) -> dict:
        out = {"item_id": [], "needed": [], "item": [], "pairs": []}
        for item, text in zip(columns["item_id"], columns["text"]):
            words = _words(text)
            for part in np.array_split(words, -(-len(words) // PART)) if len(words) else []:
                out["item_id"].append(item)
                out["needed"].append(int(np.ceil(needed_score(len(part), least))))
                out["item"].append(part.tobytes())
                out["pairs"].append(as_signed(shingle_hashes(part, 2)))
        return out

    schema = f"item_id {dict(benchmark.dtypes)['item_id']}, needed int, item binary, pairs array<long>"
    parts = in_batches(benchmark.select("item_id", "text").distinct(), schema, cut)
    return stored(parts.withColumn("part", F.monotonically_increasing_id()), "benchmark-parts")


def _marks(pairs: DataFrame) -> Broadcast:
    """A bitmap over the low bits of the column `pair`, sent to every task."""
    low = F.col("pair").bitwiseAND(F.lit((1 << _MARK_BITS) - 1)) + 1  # numbers from 1 on fill buckets from 1 on
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits")
    marks = np.zeros((1 << _MARK_BITS - 15, 1 << 12), np.uint8)
    for bucket, found in pairs.groupBy(F.bitmap_bucket_number(low)).agg(bits).collect():
        marks[bucket - 1] = np.frombuffer(found, np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(marks.ravel())


def _marked(pairs: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places of the pairs whose bit is set."""
    low = (pairs & np.uint64((1 << _MARK_BITS) - 1)).astype(np.int64)
    return np.flatnonzero(marks[low >> 3] >> (low & 7).astype(np.uint8) & 1)


def pair_uses(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(pair, uses): how often all texts hold each of `pairs`, and a few others with the same low bits."""
    marks = _marks(pairs)

    def count(columns: dict) -> dict:
        held = [np.empty(0, np.uint64)]
        for text in columns["text"]:
            own = shingle_hashes(_words(text), 2)
            held.append(own[_marked(own, marks.value)])
        found, uses = np.unique(np.concatenate(held), return_counts=True)
        return {"pair": as_signed(found), "uses": uses}

    return in_batches(docs.select("text"), "pair long, uses long", count).groupBy("pair").agg(F.sum("uses").alias("uses"))


def rare_seeds(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """(pair, part, least): each part's rarest pairs among those that texts hold, stored.

    A passage that reaches the part's score holds at least `least` of them. Pairs that no text holds
    are the rarest of all; they count as seeds but lead nowhere, so they are left out.
    """
    spare = F.least(F.lit(SPARE), F.greatest(F.col("needed") - 2, F.lit(0)))
    pairs = parts.select("part", (F.size("pairs") + 2 - F.col("needed") + spare).alias("seeds"), (spare + 1).alias("least"), F.explode("pairs").alias("pair"))
    ranked = pairs.join(pair_uses(docs, pairs), "pair", "left").withColumn(
        "place", F.row_number().over(Window.partitionBy("part").orderBy(F.col("uses").asc_nulls_first(), "pair"))
    )
    return stored(ranked.where("place <= seeds and uses is not null").select("pair", "part", "least"), "benchmark-seeds")


def _stretches(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """(stretch, doc_id, text_hash, begin, words, held): stretches of texts with the seeds they hold, stored.

    An alignment spans less than two parts' words, so the stretch in which it begins has it whole.
    """
    marks = _marks(seeds)

    def find(columns: dict) -> dict:
        out = {c: [] for c in ("doc_id", "text_hash", "begin", "words", "held")}
        for doc_id, text_hash, text in zip(columns["doc_id"], columns["text_hash"], columns["text"]):
            words = _words(text)
            pairs = shingle_hashes(words, 2)
            at = _marked(pairs, marks.value)
            for begin in np.unique(np.concatenate([at, np.maximum(at - 2 * PART, 0)]) // _STRETCH) * _STRETCH:
                end = begin + _STRETCH + 2 * PART
                out["doc_id"].append(doc_id), out["text_hash"].append(text_hash), out["begin"].append(int(begin))
                out["words"].append(words[begin:end].tobytes())
                out["held"].append(as_signed(np.unique(pairs[at[slice(*np.searchsorted(at, [begin, end]))]])))
        return out

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, begin long, words binary, held array<long>"
    found = in_batches(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), schema, find)
    return stored(found.withColumn("stretch", F.monotonically_increasing_id()), "benchmark-passages")


def _passages(item: np.ndarray, words: np.ndarray, needed: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first word, passage) wherever `words` have enough pairs of an item close together."""
    size = len(item)
    if size < SHORTEST:
        if np.array_equal(item, words):
            yield 0, words
        return
    at, offset = np.nonzero(shingle_hashes(words, 2)[:, None] == shingle_hashes(item, 2))
    # Added and missing words move the place where the item would start by less than its size.
    cell = (at - offset) // size
    found, hits = np.unique(np.concatenate([cell, cell - 1]), return_counts=True)
    for c in found[(hits >= needed - 1) & (found >= -1)].tolist():
        start = max(0, c * size)
        yield start, words[start : (c + 3) * size]


def _held(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """(doc_id, text_hash, item_id, similarity, last_word) of each passage that holds enough of an item's part."""
    parts = item_parts(benchmark, least)
    seeds = rare_seeds(docs, parts)
    stretches = _stretches(docs, seeds)
    hits = stretches.select("stretch", F.explode("held").alias("pair")).join(seeds, "pair")
    likely = hits.groupBy("stretch", "part").agg(F.count("*").alias("n"), F.first("least").alias("least")).where("n >= least")
    pairs = likely.select("stretch", "part").join(parts.drop("pairs"), "part").join(stretches.drop("held"), "stretch")

    def score(columns: dict) -> dict:
        out = {c: [] for c in ("doc_id", "text_hash", "item_id", "similarity", "last_word")}
        items = [np.frombuffer(x, np.uint64) for x in columns["item"]]
        tried = [
            (i, start, passage) for i, item in enumerate(items)
            for start, passage in _passages(item, np.frombuffer(columns["words"][i], np.uint64), columns["needed"][i])
        ]
        for a in range(0, len(tried), _TOGETHER):
            now = tried[a : a + _TOGETHER]
            for (i, start, _), score, last in zip(now, *align([items[i] for i, *_ in now], [p for *_, p in now])):
                if score >= columns["needed"][i]:
                    for c in ("doc_id", "text_hash", "item_id"):
                        out[c].append(columns[c][i])
                    out["similarity"].append(float(score / len(items[i])))
                    out["last_word"].append(columns["begin"][i] + start + int(last))
        return out

    ids = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, item_id {dict(benchmark.dtypes)['item_id']}"
    return in_batches(pairs, f"{ids}, similarity double, last_word long", score)


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.4) -> DataFrame:
    """Documents that hold at least the share `least` of a benchmark item, by alignment score.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        benchmark: `item_id` and `text`; rows of one item_id are parts of it.
        least: alignment score per word of the item (or part of PART words) from which on it counts,
            if the score is also EVIDENCE or more, or the whole item where that is shorter.

    Returns one row per pair found: doc_id, item_id, similarity (of its best passage) and last_word,
    where that passage ends. Null and empty texts match nothing. Items with fewer than SHORTEST words
    match only texts that consist of them. Repeated documents and items give one row. A null id
    stays null.
    """
    best = F.max(F.struct("similarity", "last_word")).alias("best")
    found = _held(docs, benchmark, least).groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", "best.similarity", "best.last_word")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.4) -> DataFrame:
    """The rows of `docs`, all columns as they are, that hold no benchmark item as `contaminated` finds them."""
    found = stored(_held(docs, benchmark, least).select("text_hash").distinct(), "contaminated-texts")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")
