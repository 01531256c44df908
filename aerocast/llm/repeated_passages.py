"""Removal of byte strings that already occurred earlier in a document collection.

A byte goes when some string of `length` bytes covering it also starts earlier: in a document
with a smaller doc_id, or further up in the same one. The work is cut so that no task ever needs
the whole collection:

1. Every window of `length` bytes holds an anchor, its short slice with the smallest hash. Equal
   windows have equal anchors, and neighbouring windows mostly share one, so a text becomes a few
   stretches of windows, each named by its anchor and by a hash of its bytes.
2. Stretches meet by anchor. Of equal stretches all but the first are repeats as they stand.
3. Where stretches with one anchor differ, a repeat may begin or end inside them. The first of
   each kind joins a suffix collection, built column by column, whose common prefixes show which
   windows are equal.
4. An anchor so common that many documents continue it differently would fill one task. A small
   sample of documents finds such anchors, and their windows meet one by one, by their own bytes.
   This changes where the comparison happens, not its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.suffix_collection import SuffixCollection
from aerocast.llm.tables import as_signed, identified, stored
from aerocast.llm.text import encoded, slice_hashes

ANCHOR = 32  # bytes of an anchor
PIECE = 1 << 19  # bytes of a text handled at a time
COLLECTION = 2000  # texts after which a suffix collection is complete; whole anchors stay together
SAMPLE = 64  # one document in so many is looked at for busy anchors
BUSY = 500  # documents of the sample that make an anchor busy; such anchors are few by their number

_STRETCH = "anchor long, bytes_hash long, row long, at long, windows int"
_RANGES = "row long, start long, stop long, anchor long"


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Windows of a text grouped by anchor: anchor hash, hash of the bytes, first window, windows."""
    found = []
    width = length - ANCHOR + 1  # places an anchor can take in a window
    for at in range(0, len(data) - length + 1, PIECE):
        a = np.frombuffer(data, np.uint8, min(PIECE + length - 1, len(data) - at), at)
        places = np.arange(len(a) - ANCHOR + 1)
        hashes = slice_hashes(a, places, places + ANCHOR)
        # The place in the low bits makes the first of equal slices the anchor.
        least = (hashes >> np.uint64(20) << np.uint64(20)) | places.astype(np.uint64)
        size = 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        windows = len(a) - length + 1
        least = np.minimum(least[:windows], least[width - size :][:windows])
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(np.append(first, windows))
        found.append((hashes[anchor[first]], slice_hashes(a, first, first + count + length - 1), first + at, count))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _merged(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges joined where they touch or overlap; input sorted by row and start."""
    if not len(row):
        return row, start, stop
    # Offset by row, so a running maximum never reaches into the next row.
    number = np.cumsum(np.diff(row, prepend=row[0]) != 0)
    far = int(stop.max()) + 1
    reach = np.maximum.accumulate(stop + number * far)
    new = np.append(True, start[1:] + number[1:] * far > reach[:-1])
    first = np.flatnonzero(new)
    return row[first], start[first], (reach - number * far)[np.append(first[1:], len(row)) - 1]


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    names = [x.split() for x in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, names)], [n for n, _ in names])


def _busy_anchors(docs: DataFrame, length: int) -> list[int]:
    """Anchors that continue differently in at least BUSY documents of the sample.

    At most (stretches of the sample / BUSY) of them exist; each costs eight bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                anchor, content, _, _ = stretches(encoded(text), length)
                yield _batch("anchor long, bytes_hash long", as_signed(anchor), as_signed(content))

    sample = docs.where(F.xxhash64("row") % SAMPLE == 0).select("text")
    found = sample.mapInArrow(run, "anchor long, bytes_hash long").distinct()
    return [r[0] for r in found.groupBy("anchor").count().where(F.col("count") >= BUSY).select("anchor").collect()]


def _cut(docs: DataFrame, length: int, busy: list[int]) -> DataFrame:
    """The stretches of all texts. Of equal ones in a batch only the first goes on; the others are
    repeats already and pass as rows of zero windows that hold their range."""
    crowded = np.sort(np.array(busy, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = batch.column("row").to_numpy(), []
            for row, text in zip(rows, batch.column("text").to_pylist()):
                data = encoded(text)
                anchor, content, at, count = stretches(data, length)
                anchor = as_signed(anchor)
                if len(crowded) and (apart := np.isin(anchor, crowded)).any():
                    single = np.concatenate([np.arange(a, a + c) for a, c in zip(at[apart], count[apart])])
                    own = np.concatenate([slice_hashes(np.frombuffer(data, np.uint8, int(c) + length - 1, int(a)), np.arange(c), np.arange(c) + length) for a, c in zip(at[apart], count[apart])])
                    anchor = np.concatenate([anchor[~apart], as_signed(own)])
                    content = np.concatenate([content[~apart], own])
                    at, count = np.concatenate([at[~apart], single]), np.concatenate([count[~apart], np.ones(len(single), np.int64)])
                parts.append((anchor, as_signed(content), np.full(len(at), row), at, count))
            if not parts:
                continue
            anchor, content, row, at, count = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((at, row, content, anchor))
            again = np.append(False, (np.diff(anchor[order]) == 0) & (np.diff(content[order]) == 0))[: len(order)]
            kept, gone = np.sort(order[~again]), order[again]
            yield _batch(_STRETCH, anchor[kept], content[kept], row[kept], at[kept], count[kept])
            gone = gone[np.lexsort((at[gone], row[gone]))]
            r, start, stop = _merged(row[gone], at[gone], at[gone] + count[gone] + length - 1)
            # Spread over the anchors, since these rows meet nobody.
            yield _batch(_STRETCH, as_signed(r.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), stop, r, start, np.zeros(len(r), np.int32))

    return docs.select("row", "text").mapInArrow(run, _STRETCH)


def _met(cut: DataFrame, length: int) -> DataFrame:
    """Ranges that repeat as they stand (anchor null), and the first of each kind where kinds differ."""

    def decide(anchor, content, row, at, count) -> Iterator[pa.RecordBatch]:
        done = count == 0
        r, start, stop = row[done], at[done], content[done]
        anchor, content, row, at, count = (x[~done] for x in (anchor, content, row, at, count))
        if len(anchor):
            new_anchor = np.append(True, np.diff(anchor) != 0)
            first = new_anchor | np.append(True, np.diff(content) != 0)
            kinds = np.bincount(np.cumsum(new_anchor) - 1, weights=first)[np.cumsum(new_anchor) - 1]
            open_ = first & (kinds > 1)
            r, start, stop = np.append(r, row[~first]), np.append(start, at[~first]), np.append(stop, (at + count + length - 1)[~first])
        order = np.lexsort((start, r))
        merged = _merged(r[order], start[order], stop[order])
        yield pa.RecordBatch.from_arrays([*map(pa.array, merged), pa.nulls(len(merged[0]), pa.int64())], ["row", "start", "stop", "anchor"])
        if len(anchor):
            yield _batch(_RANGES, row[open_], at[open_], (at + count + length - 1)[open_], anchor[open_])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted; the last anchor of a batch waits for the next one.
        held = None
        for batch in batches:
            now = [c.to_numpy() for c in batch.columns]
            if held is not None:
                now = [np.append(a, b) for a, b in zip(held, now)]
            cut_at = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            if cut_at:
                yield from decide(*(x[:cut_at] for x in now))
            held = [x[cut_at:] for x in now]
        if held is not None and len(held[0]):
            yield from decide(*held)

    by_anchor = cut.repartition("anchor").sortWithinPartitions("anchor", "bytes_hash", "row", "at")
    return by_anchor.mapInArrow(run, _RANGES)


def _compared(docs: DataFrame, open_ranges: DataFrame, length: int) -> DataFrame:
    """Repeated ranges inside stretches that share an anchor but differ."""
    wanted = open_ranges.groupBy("row").agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("ranges"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "ranges"))):
                data = encoded(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["anchor"] for x in ranges], pa.int64()), pa.array([row] * len(ranges), pa.int64()),
                     pa.array([x["start"] for x in ranges], pa.int64()), pa.array([data[x["start"] : x["stop"]] for x in ranges], pa.binary())],
                    ["anchor", "row", "start", "part"],
                )

    def repeats(rows: list[int], starts: list[int], parts: list[bytes]) -> pa.RecordBatch:
        collection = SuffixCollection(parts, length)
        windows = np.fromiter((len(p) - length + 1 for p in parts), np.int64, len(parts))
        group = np.cumsum(collection.shared < length)  # suffixes that share `length` bytes
        inside = np.arange(windows.max()) < windows[:, None]
        text, offset = np.nonzero(inside)
        same = group[collection.ranks(int(windows.max()))[inside]]
        row, at = np.array(rows)[text], np.array(starts)[text] + offset
        order = np.lexsort((at, row, same))
        again = order[np.append(False, np.diff(same[order]) == 0)]
        again = again[np.lexsort((at[again], row[again]))]
        return _batch("row long, start long, stop long", *_merged(row[again], at[again], at[again] + length))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, starts, parts, last = [], [], [], None
        for batch in batches:
            for anchor, row, start, part in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if anchor != last and len(parts) >= COLLECTION:
                    yield repeats(rows, starts, parts)
                    rows, starts, parts = [], [], []
                last = anchor
                rows.append(row), starts.append(start), parts.append(part)
        if parts:
            yield repeats(rows, starts, parts)

    cut = docs.select("row", "text").join(wanted, "row").mapInArrow(slices, "anchor long, row long, start long, part binary")
    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(collect, "row long, start long, stop long")


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """(row, start, stop) of repeated bytes for `docs` with a unique `row` and `text`; ranges may overlap."""
    met = stored(_met(_cut(docs, length, _busy_anchors(docs, length)), length), "met-stretches")
    inside = _compared(docs, met.where("anchor is not null"), length)
    return met.where("anchor is null").select("row", "start", "stop").unionByName(inside)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes covered by a `length`-byte string that also starts earlier.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        length: bytes of a repeated string; from 33 to 255.

    Returns one row per distinct document: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (binary, the remaining bytes joined). All strings are judged on the input.
    Matches never cross documents. Null and short texts lose nothing; a null text is empty. Rows
    equal in doc_id and text are one document; a null doc_id comes after all others, and different
    texts under one doc_id are ordered by text.
    """
    docs = _with_ranges(identified(docs), length).select("doc_id", "text", "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_without(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist())]
            numbers = [pa.array([c[i] for c in cut], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array([c[3] for c in cut], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def _with_ranges(docs: DataFrame, length: int) -> DataFrame:
    ranges = repeated_ranges(docs, length).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return docs.join(ranges, "row", "left")


def _without(text: str | None, ranges: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes and runs removed from it, and what is left."""
    data, parts, at, gone, runs = encoded(text), [], 0, 0, 0
    for start, stop in sorted((x["start"], x["stop"]) for x in ranges or ()):
        if start > at or not runs:
            parts.append(data[at:start])
            runs, gone, at = runs + 1, gone + stop - start, stop
        elif stop > at:
            gone, at = gone + stop - at, stop
    return len(data), gone, runs, b"".join([*parts, data[at:]])


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """`docs` with repeated passages cut from their texts and `n_chars`, if there, counted again.

    Other columns stay as they are. Characters of which a cut takes some bytes go whole. Documents
    left without a word by the cuts go; those that lost nothing stay as they are. Repeated rows
    count as later documents.
    """
    found = _with_ranges(identified(docs, others=True), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                texts.append(_without(text, ranges)[3].decode("utf-8", "ignore") if ranges else text)
                keep.append(not ranges or bool(texts[-1].strip()))
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("others")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "others"]).filter(pa.array(keep, pa.bool_()))

    kept = found.select("doc_id", "text", "ranges", "others").mapInArrow(run, found.select("doc_id", "text", "others").schema)
    size = F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": size}
    return kept.select(*[columns.get(c, F.col("others")[c]).alias(c) for c in docs.columns])
