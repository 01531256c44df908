"""A Merkle manifest of a document table: one digest for all of it, and a proof for every row.

The rows of each language form a tree in which every eight consecutive nodes become one, and the
roots of the languages form a last tree. Nodes travel in superblocks of 512. On the way up each
superblock is reduced to its top node, until every tree has one. On the way down a superblock meets
the one outer node that stands for it, whose proof is known by then, and finishes its own part: it
builds its levels again, joins their siblings to the outer proof and folds every row to the root.
So a task holds one superblock, whatever the size of a tree.

A proof is a text with one part a level, from the leaf up, parted by slashes. A part is what was
hashed at that level, with a star in place of the node's own digest.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.numbering import numbered
from aerocast.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8  # nodes that become one
STEPS = 3  # levels that a superblock holds above its nodes
SUPERBLOCK = RUN**STEPS
_DIGEST = 64  # characters


def _hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: of each value its bytes, a colon and itself, or a hyphen for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: str, proof: str) -> str:
    """The root that a row's digest and its proof lead to."""
    for part in proof.split("/") if proof else ():
        digest = _hashed(part.replace("*", digest))
    return digest


def _levels(digests: list[str], n: int) -> list[list[str]]:
    """A superblock's nodes and the levels above them; its tree has `n` nodes at the lowest of these."""
    levels = [digests]
    while n > 1 and len(levels) <= STEPS:
        below = levels[-1]
        levels.append([_hashed("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
        n = -(-n // RUN)
    return levels


def _proofs(levels: list[list[str]], outer: str) -> list[str]:
    """The proof of each of a superblock's lowest nodes, given that of its top node."""
    parts = []
    for below in levels[:-1]:
        parts.append([])
        for i in range(0, len(below), RUN):
            run = "".join(below[i : i + RUN])
            parts[-1] += [f"{run[:at]}*{run[at + _DIGEST :]}" for at in range(0, len(run), _DIGEST)]
    tail = [outer] if outer else []
    return ["/".join([level[i // RUN**k] for k, level in enumerate(parts)] + tail) for i in range(len(levels[0]))]


def _superblocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("rank") / SUPERBLOCK)).groupBy("tree", "block")


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("rank")
    n = int(nodes["n"].iloc[0])
    top = _levels(nodes["digest"].tolist(), n)[-1][0]
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "rank": nodes["block"].iloc[:1], "n": -(-n // SUPERBLOCK), "digest": top})


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """`nodes`, the top nodes of their superblocks, the top nodes of those, and so on to one a tree."""
    steps, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(steps) == 1 or most > 1:
        tops = _superblocks(steps[-1].select("tree", "rank", "n", "digest")).applyInPandas(_top, "tree string, rank long, n long, digest string")
        steps.append(stored(tops, "superblock-tops"))
        most = -(-most // SUPERBLOCK)
    return steps


def _exchanged(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """`nodes` with their proofs, from `outer`: tree, rank, proof and root of each superblock's top node.

    Where `nodes` have a digest `held`, `folded_root` is what it leads to.
    """
    held = "held" in nodes.columns
    own = [c for c in nodes.columns if c not in ("tree", "rank", "n")]
    more = [c for c in outer.columns if c not in ("tree", "rank", "proof")]

    def finish(inner: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("rank").reset_index(drop=True)
        if inner.empty:
            return pd.DataFrame({c: [] for c in ["tree", "rank", *own, "proof", *more] + ["folded_root"] * held})
        levels = _levels(inner["digest"].tolist(), int(inner["n"].iloc[0]))
        out = inner[["tree", "rank", *own]].assign(proof=_proofs(levels, top["proof"].iloc[0]), **{c: top[c].iloc[0] for c in more})
        return out.assign(folded_root=[fold(d, p) for d, p in zip(out["held"], out["proof"])]) if held else out

    types = "tree string, rank long, " + "".join(f"{c} string, " for c in [*own, "proof", *more] + ["folded_root"] * held)
    tops = outer.withColumnRenamed("rank", "block").groupBy("tree", "block")
    return _superblocks(nodes).cogroup(tops).applyInPandas(finish, types.rstrip(", "))


def _descended(steps: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The lowest nodes of `steps` with their proofs, from those of the trees' roots."""
    for nodes in steps[-2:0:-1]:
        outer = stored(_exchanged(nodes, outer).drop("digest"), "outer-proofs")
    return _exchanged(steps[0], outer)


def merkle_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, tree: str = "lang", key: str = "doc_id", held: dict[str, str] | None = None) -> DataFrame:
    """Digest and proof of every row, the roots above it, and whether a copy of it still matches.

    Args:
        docs: the table; columns other than those named here are ignored.
        fields: columns that a row's digest covers.
        tree: column whose values have a tree each, ordered by UTF-8 bytes, null first.
        key: column that orders the rows of a tree, null first. Rows with the same key are ordered by digest.
        held: for fields of which `docs` also has a copy to be checked, the column with that copy.

    Returns one row per row of `docs`: the key, leaf, subroot (of its tree), root, proof, folded_root
    (to which the copy and the proof lead) and verified (whether that is the root). Null and empty
    values differ. An empty table has no rows.
    """
    copy = {f: f for f in fields} | (held or {})
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        row_digest([F.col(f) for f in fields]).alias("digest"),
        row_digest([F.col(copy[f]) for f in fields]).alias("held"),
    )
    ranked = numbered(stored(leaves, "row-digests"), "tree", ["key", "digest"])
    # As text, keys come back from pandas as they were, nulls and large numbers included.
    steps = _climbed(ranked.withColumn("key", F.col("key").cast("string")))

    subroots = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    above = _climbed(numbered(subroots, "tree", ["name"]))
    root = above[-1].select("tree", "rank", F.lit("").alias("proof"), F.col("digest").alias("root"))
    outer = _descended(above, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), "proof", F.col("digest").alias("subroot"), "root")
    proven = _descended(steps, stored(outer, "subroot-proofs"))
    return proven.select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
