"""Resharding a stored collection to equal sizes while moving the fewest bytes.

Every new shard continues an old one where it can. What the old shards hold and what the new ones
may hold is a flow problem: a byte that stays costs nothing, a byte that changes its shard costs one.
The cheapest flow says how much each old shard gives to each new one. Rows move in blocks, parts of a
shard by a hash, which are dealt out to fill these amounts; then the shards that gave or took a block
are written anew, and all others stay as they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.numbering import numbered
from aerocast.llm.tables import stored

BLOCKS = 1024  # blocks that a new shard has, about
SLACK = 0.01  # share of the mean size by which shards may differ before anything moves


def cheapest_flow(supply: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts [i, j] from each supply to each room that place all supply at the least total cost.

    Each round sends as much as it can along the cheapest way from what is left of the supply to a
    room that is not full; a way may take back what earlier rounds have sent.
    """
    left, space, flow = supply.astype(np.int64), room.astype(np.int64), np.zeros(cost.shape, np.int64)
    if left.sum() > space.sum():
        raise ValueError("the supply exceeds the room")
    while left.any():
        reach, via = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)  # of each supply: cost, room that gives back
        price, source = np.full(len(space), np.inf), np.full(len(space), -1)  # of each room: cost, supply that sends
        while True:
            ways = reach[:, None] + cost
            better = ways.min(0) < price - 1e-9
            if not better.any():
                break
            price[better], source[better] = ways.min(0)[better], ways.argmin(0)[better]
            back = np.where(flow > 0, price[None, :] - cost, np.inf)
            better = back.min(1) < reach - 1e-9
            reach[better], via[better] = back.min(1)[better], back.argmin(1)[better]
        j = int(np.where(space > 0, price, np.inf).argmin())
        path, i = [(int(source[j]), j, 1)], int(source[j])
        while via[i] >= 0:
            path.append((i, int(via[i]), -1))
            i = int(source[via[i]])
            path.append((i, path[-1][1], 1))
        amount = min([left[i], space[j], *(flow[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] += sign * amount
        left[i] -= amount
        space[j] -= amount
    return flow


def continued(sizes: dict, shards: int) -> dict:
    """Old shard -> new shard that continues it: the one with its number, else the largest to numbers still free."""
    own = {old: old for old in sizes if isinstance(old, int) and 0 <= old < shards}
    free = [j for j in range(shards) if j not in own]
    others = sorted((old for old in sizes if old not in own), key=lambda old: (-sizes[old], str(old)))
    return own | dict(zip(others, free))


def deal_blocks(blocks: list[tuple], shards: int, slack: float = SLACK) -> list[int]:
    """The new shard of each block (old shard, number in it, bytes)."""
    sizes: dict = {}
    for old, _, size in blocks:
        sizes[old] = sizes.get(old, 0) + size
    own, total = continued(sizes, shards), sum(sizes.values())
    # Old shards that no new one continues differ in nothing the cost knows, so they are one supply.
    group = {old: own.get(old, shards) for old in sizes}
    supply = np.zeros(shards + 1, np.int64)
    for old, size in sizes.items():
        supply[group[old]] += size
    if not supply[shards] and np.ptp(supply[:shards]) <= slack * total / shards:
        return [group[old] for old, _, _ in blocks]
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    flow = cheapest_flow(supply, room, 1.0 - np.eye(shards + 1, shards))
    dealt = [0] * len(blocks)
    for k in sorted(range(len(blocks)), key=lambda k: (-blocks[k][2], str(blocks[k][:2]))):
        old, _, size = blocks[k]
        due = flow[group[old]]
        # Blocks do not fill their amounts exactly; what one goes over is taken from the room left for later ones.
        dealt[k] = j = int(np.where(due > 0, np.minimum(due, room), room - total).argmax())
        due[j] -= size
        room[j] -= size
    return dealt


def reshard(docs: DataFrame, shards: int, current: str = "shard", slack: float = SLACK) -> DataFrame:
    """`docs` in shards of nearly equal size, all columns kept, with `shard` and `slot`, the place in it from 0.

    Args:
        docs: `doc_id`, `text` and the column named by `current`. Columns `shard` and `slot` are replaced.
        shards: number of new shards, 0 to `shards` - 1.
        current: column with the shard, or file, that a row is in; null is a shard of its own. The driver
            holds and broadcasts one line for each of these, and about 1,024 for each new shard.
        slack: share of the mean size by which shards may differ before anything moves.

    A row's size is the number of its text's UTF-8 bytes, null as none, plus 1. Sizes differ by
    little more than the largest row. If `docs` comes from here, shards that keep all their rows and
    get no others are read where they are; all others are written to the shared folder, each in a
    folder of its own. Repeated rows are rows like others. An empty table stays empty.
    """
    spark = docs.sparkSession
    key, size = F.xxhash64("doc_id", "text"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = stored(docs.select(F.col(current).alias("old"), key.alias("key"), size.alias("size")), "row-sizes")
    olds = rows.groupBy("old").agg(F.sum("size").alias("size")).collect()
    most = max(1, sum(r["size"] for r in olds) // (shards * BLOCKS))
    old_type = docs.schema[current].dataType.simpleString()
    cuts = spark.createDataFrame([(r["old"], -(-r["size"] // most)) for r in olds], f"old {old_type}, parts long")

    def in_blocks(df: DataFrame) -> DataFrame:
        cut = cuts.withColumnRenamed("old", "_old")
        return df.join(F.broadcast(cut), F.col("old").eqNullSafe(F.col("_old"))).withColumn("block", F.pmod("key", "parts")).drop("_old", "parts")

    blocks = [tuple(r) for r in in_blocks(rows).groupBy("old", "block").agg(F.sum("size").alias("size")).collect()]
    dealt = deal_blocks(blocks, shards, slack)
    same = current == "shard" and "slot" in docs.columns
    affected = {j for (old, _, _), j in zip(blocks, dealt) if not same or old != j} | {old for (old, _, _), j in zip(blocks, dealt) if old != j}
    moves = [(old, block, j) for (old, block, _), j in zip(blocks, dealt) if j in affected]
    plan = spark.createDataFrame(moves, f"_old {old_type}, _block long, shard int")

    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(current).alias("old"), key.alias("key"))
    placed = in_blocks(whole).join(F.broadcast(plan), F.col("old").eqNullSafe(F.col("_old")) & (F.col("block") == F.col("_block")))
    written = numbered(placed.select("row", "key", "shard"), "shard", ["key", "row.doc_id"], folders=True)
    out = written.select("row.*", "shard", F.col("rank").alias("slot"))
    if not same:
        return out
    stay = docs.where(~F.col("shard").isin(sorted(j for j in affected if j is not None)) & F.col("shard").isNotNull())
    return stay.select(*[F.col(f"`{c}`") for c in kept], F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")).unionByName(out)
