"""Manifest, periodic runs and resharding against plain Python, on small rows made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from aerocast.llm.merkle_manifest import fold, merkle_manifest
from aerocast.llm.periodic_runs import SquareCatcher, periodic_runs, runs_of
from aerocast.llm.resharding import cheapest_flow, deal_blocks, reshard

FIELDS = ("doc_id", "source", "text")


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_of_trees_over_several_superblocks(spark):
    sizes = {None: 1, "": 9, "z": 1100, "é": 8}
    rows = [(i, s, f"text {i}" if i % 7 else None, f"text {i}" if i % 14 else "other") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copy string").repartition(5)
    subroots = {s: root_of([leaf(*r[:3]) for r in rows if r[1] == s]) for s in sizes}
    root = root_of(list(subroots.values()))
    got = {r.doc_id: r for r in merkle_manifest(docs, FIELDS, tree="source", held={"text": "copy"}).collect()}
    assert len(got) == len(rows)
    for i, source, text, copy in rows:
        r = got[i]
        assert (r.leaf, r.subroot, r.root) == (leaf(i, source, text), subroots[source], root)
        assert fold(r.leaf, r.proof) == root and r.folded_root == fold(leaf(i, source, copy), r.proof)
        assert r.verified == (text == copy)


def test_manifest_of_odd_rows(odd, documents):
    got = merkle_manifest(odd, FIELDS, tree="source")
    rows = got.collect()
    assert got.columns[0] == "doc_id" and len(rows) == 10 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    assert merkle_manifest(odd.limit(0), FIELDS, tree="source").count() == 0
    assert merkle_manifest(documents([(2**60 + 1, "a"), (None, "b")]), FIELDS, tree="source").where(f"doc_id = {2**60 + 1}").count() == 1
    (one,) = merkle_manifest(documents([(3, "a")]), FIELDS, tree="source").collect()
    assert one.leaf == one.subroot == one.root == leaf(3, "x", "a") and one.proof == ""


def runs_by_hand(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_match_a_plain_search_however_the_words_arrive():
    rng, seen = random.Random(1), 0
    for _ in range(300):
        words = []
        while len(words) < 150:
            phrase = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 33]))]
            words += (phrase * 6)[: rng.randrange(1, 6 * len(phrase) + 1)]
        expected = runs_by_hand(words)
        assert runs_of([words, [], words[:20], words]) == [expected, [], runs_by_hand(words[:20]), expected]
        catcher, at = SquareCatcher(), 0
        while at < len(words):
            step = rng.choice([1, 5, 40])
            catcher.append(np.array(words[at : at + step]))
            at += step
            assert catcher.runs() == runs_by_hand(words[:at])
        seen += len(expected)
    assert seen > 300


def test_run_columns(documents, odd):
    text = "start here " + "one two\nthree " * 9 + "ONE end"
    rows = {r.doc_id: r for r in periodic_runs(documents([(1, text), (2, None), (3, " \t")])).collect()}
    assert [tuple(x) for x in rows[1].runs] == [(1, 27, 3)] and tuple(rows[1].strongest) == (1, 27, 3)
    assert rows[1].collapsed == "start here one two three ONE end"
    assert all(rows[i].runs == [] and rows[i].strongest is None and rows[i].collapsed == "" for i in (2, 3))
    assert periodic_runs(odd).count() == 10 and periodic_runs(odd.limit(0)).count() == 0


def test_flow_costs_least():
    rng = np.random.default_rng(3)
    for _ in range(60):
        supply, room, cost = rng.integers(0, 4, 3), rng.integers(0, 4, 3), rng.integers(0, 6, (3, 3)).astype(float)
        if supply.sum() > room.sum():
            continue
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        slots = [j for j, n in enumerate(room) for _ in range(n)]
        best = min(sum(cost[i, j] for i, j in zip(units, order)) for order in itertools.permutations(slots, len(units)))
        flow = cheapest_flow(supply, room, cost)
        assert (flow.sum(1) == supply).all() and (flow.sum(0) <= room).all() and (flow >= 0).all()
        assert (flow * cost).sum() == pytest.approx(best)


def test_blocks_move_only_what_is_too_much():
    blocks = [(old, b, 100) for old, n in ((0, 30), (1, 10), (2, 20)) for b in range(n)]
    dealt = deal_blocks(blocks, 3)
    assert np.bincount(dealt).tolist() == [20, 20, 20]
    assert sum(old != j for (old, _, _), j in zip(blocks, dealt)) == 10
    assert deal_blocks([("b", 0, 5), ("a", 0, 9)], 2) == [1, 0] or deal_blocks([("b", 0, 5), ("a", 0, 9)], 2) == [0, 0]


def sizes(rows, key="shard"):
    out = {}
    for r in rows:
        out[r[key]] = out.get(r[key], 0) + len((r.text or "").encode()) + 1
    return out


def test_shards_are_even_and_only_changed_ones_are_written(spark):
    rng = random.Random(5)
    rows = [(i, "é" * rng.randrange(200), "big" if i % 3 else f"f{i % 5}", i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, key long")
    even = reshard(docs, 4, current="file")
    assert even.columns == ["doc_id", "text", "file", "key", "shard", "slot"]
    got = even.collect()
    assert sorted((r.doc_id, r.text, r.file, r.key) for r in got) == sorted(rows)
    total = sizes(got)
    assert set(total) == {0, 1, 2, 3} and max(total.values()) - min(total.values()) < 800
    for shard in total:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))

    same = reshard(even, 4)
    assert {(r.doc_id, r.shard, r.slot) for r in same.collect()} == {(r.doc_id, r.shard, r.slot) for r in got}
    assert set(same.inputFiles()) == set(even.inputFiles())

    more = reshard(even, 5).collect()
    moved = {r.doc_id: r.shard for r in got}
    assert all(r.shard in (4, moved[r.doc_id]) for r in more)
    total = sizes(more)
    assert len(total) == 5 and max(total.values()) - min(total.values()) < 800


def test_resharding_odd_rows(odd):
    placed = reshard(odd, 3, current="source").collect()
    assert len(placed) == 10 and {r.shard for r in placed} <= {0, 1, 2}
    assert reshard(odd.limit(0), 3, current="source").count() == 0
    assert reshard(odd.selectExpr("*", "cast(null as string) as file"), 2, current="file").count() == 10
