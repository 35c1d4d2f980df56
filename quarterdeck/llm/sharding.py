"""Assign documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring of cells. A document falls on the cell given by its
text's hash and belongs to the next point clockwise; when that point's shard is full, it goes on
clockwise to the next point whose shard has room. The capacities add up to the number of rows
and differ by at most one, so the shards' row counts do too. Equal texts share a cell and stay
together as far as the capacities allow. Null texts count as empty and share a cell.

The ring is walked once over row counts per cell, a table whose size is that of the ring and not
of the data. Rows then find their shard and their place in it by their rank within the cell.
"""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.llm.common import running_start, stored, text_or_empty

CELLS = 16384
POINTS_PER_SHARD = 128
CELL_BUCKETS = 256


def ring_points(shards: int, points: int = POINTS_PER_SHARD, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every point, by cell. A point that meets another takes the next free cell."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for copy in range(points):
            cell = crc32(f"{shard}/{copy}".encode()) % cells
            while cell in taken:
                cell = (cell + 1) % cells
            taken[cell] = shard
    return sorted(taken.items())


def walk_ring(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of each cell: (cell, first rank, end rank, shard, first slot) per run."""
    points = ring_points(shards)
    at = [cell for cell, _ in points]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    runs = []
    for cell in sorted(counts):
        rank, left, point = 0, counts[cell], bisect_left(at, cell)
        while left:
            shard = points[point % len(points)][1]
            n = min(left, room[shard] - filled[shard])
            if n:
                runs.append((cell, rank, rank + n, shard, filled[shard]))
                filled[shard] += n
                rank, left = rank + n, left - n
            point += 1
    return runs


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard) to every row.

    Input columns of those names give way. Repeated rows are placed one by one.
    """
    rows = documents.drop("shard", "slot").withColumn("_hash", F.xxhash64(text_or_empty()))
    rows = rows.withColumn("_cell", F.pmod("_hash", F.lit(CELLS)).cast("int")).withColumn("_one", F.lit(1))
    counts = {r["_cell"]: r["n"] for r in rows.groupBy("_cell").agg(F.count("*").alias("n")).collect()}
    ranked = running_start(rows, "_cell", ["doc_id", "_hash"], "_one", F.lit(CELL_BUCKETS), "_rank")
    runs = run_table(documents, walk_ring(counts, shards))
    return (
        ranked.join(
            F.broadcast(runs),
            (F.col("_cell") == F.col("_at")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
        )
        .withColumn("shard", F.col("_shard"))
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
        .drop("_hash", "_cell", "_one", "_rank", "_at", "_from", "_to", "_shard", "_slot")
    )


def run_table(documents: DataFrame, runs: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """The walk's runs as a table; at most one run per cell and one per filled shard more."""
    schema = "_at int, _from long, _to long, _shard int, _slot long"
    return stored(documents.sparkSession.createDataFrame(runs, schema).coalesce(1), "shard-runs")
