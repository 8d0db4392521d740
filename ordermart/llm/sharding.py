"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a hash ring, and a row belongs to the shard that owns the
next point clockwise. A shard takes no more than its bound; rows beyond it continue
clockwise to the next shard with room, so the loads are balanced while most rows stay
where plain consistent hashing puts them.

The ring is cut into a fixed number of cells. Rows are counted per cell in parallel, the
overflow is routed over those counts (a table bounded by the number of cells, whatever
the input), and each row finds its place from its rank within its cell.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.batches import documents, stored

CELLS = 1 << 14


def ring_owners(shards: int, points_per_shard: int) -> tuple[list[int], list[int]]:
    """Cells of the ring that hold a virtual node, in order, and the shard of each node."""
    nodes = sorted(
        (int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest(), "big") % CELLS, shard)
        for shard in range(shards)
        for point in range(points_per_shard)
    )
    return [cell for cell, _ in nodes], [shard for _, shard in nodes]


def route_cells(counts: dict[int, int], shards: int, points_per_shard: int, slack: float) -> list[dict[str, int]]:
    """Say which ranks of every cell go to which shard, and at which slot they begin.

    Rows that a shard owns have precedence over rows that overflow into it.
    """
    cells, owners = ring_owners(shards, points_per_shard)
    node_of = {cell: bisect_left(cells, cell) % len(cells) for cell in counts}
    demand = [0] * shards
    for cell, count in counts.items():
        demand[owners[node_of[cell]]] += count
    total = sum(counts.values())
    if slack:
        room = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards] * shards
        for shard in sorted(range(shards), key=lambda s: (-demand[s], s))[: total % shards]:
            room[shard] += 1
    used = [0] * shards
    routes: list[dict[str, int]] = []

    def place(cell: int, rank: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - used[shard])
        if taken:
            routes.append({"cell": cell, "first": rank, "last": rank + taken - 1, "shard": shard, "slot": used[shard]})
            used[shard] += taken
        return taken

    overflow = []
    for cell in sorted(counts):
        taken = place(cell, 0, counts[cell], owners[node_of[cell]])
        if taken < counts[cell]:
            overflow.append((cell, taken))
    following = list(range(1, len(cells))) + [0]  # the next node that may have room, shortened as shards fill up
    for cell, rank in overflow:
        start = node = node_of[cell]
        while rank < counts[cell]:
            rank += place(cell, rank, counts[cell] - rank, owners[node])
            if rank < counts[cell]:
                node = following[node]
                while used[owners[node]] >= room[owners[node]]:
                    node = following[node]
                following[start] = node
    return routes


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", points_per_shard: int = 64, slack: float = 0.0
) -> DataFrame:
    """One row per input row: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``slack`` is how far a shard's row count may exceed the mean (0.05: by 5 %); with 0,
    counts differ by one at most. ``slot`` numbers a shard's rows from 0 without gaps.
    ``size`` is the text's UTF-8 length plus 8 bytes.

    A null text has no bytes and the checksum of an empty one; null and repeated ids are
    placed like any other value, identical rows sharing a cell. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ).withColumn("position", F.xxhash64("doc_id", "text_crc32", "size"))
    ).withColumn("cell", F.pmod("position", F.lit(CELLS)).cast("int"))
    counts = {row["cell"]: row["count"] for row in rows.groupBy("cell").count().collect()}
    routes = json.dumps(route_cells(counts, shards, points_per_shard, slack))
    schema = "array<struct<cell:int, first:long, last:long, shard:int, slot:long>>"
    placed = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(routes), schema)))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("position", "doc_id", "text_crc32", "size")) - 1
    ranked = rows.withColumn("rank", rank)
    here = (ranked["cell"] == placed["cell"]) & ranked["rank"].between(placed["first"], placed["last"])
    return ranked.join(F.broadcast(placed), here).select(
        "doc_id", "size", "text_crc32", "shard", (placed["slot"] + ranked["rank"] - placed["first"]).alias("slot")
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    return assign_shards(documents(spark, tables_dir), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
