"""Balanced shards of contiguous, unsplit groups.

Equal texts form a group and stay together.  Groups lie in the order of their
texts' SHA-256.  The smallest capacity with which the groups fit into the
shards, each filled in that order, is found by binary search; the shards are
then cut within it, as evenly as whole groups allow.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.common import numbered, saved, whole_text

#: Groups are summed in 16 ** CELL_DIGITS cells by the leading digits of their key; the driver holds one sum each.
CELL_DIGITS = 4


class GroupLine:
    """Running sizes of the ordered groups: cell sums on the driver, the groups of a cell on demand."""

    def __init__(self, groups: DataFrame):
        self.groups = groups
        cells = (groups.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"))
                 .orderBy("cell").collect())
        self.names = [c.cell for c in cells]
        self.starts = np.concatenate([[0], np.cumsum([c.bytes for c in cells], dtype=np.int64)])
        self.total = int(self.starts[-1])
        self.largest = max((c.largest for c in cells), default=0)
        self.known: dict[int, tuple[list[int], list[str]]] = {}

    def cell_at(self, position: int) -> int:
        return min(int(np.searchsorted(self.starts, position, "right")) - 1, len(self.names) - 1)

    def fetch(self, positions: list[int]) -> None:
        wanted = {c for p in positions if 0 <= p <= self.total for c in [self.cell_at(p)]} - self.known.keys()
        if not wanted:
            return
        rows = (self.groups.where(F.col("cell").isin([self.names[c] for c in wanted]))
                .select("cell", "key", "bytes").collect())
        by_name: dict[str, list] = {}
        for row in sorted(rows, key=lambda r: r.key):
            by_name.setdefault(row.cell, []).append(row)
        for c in wanted:
            own = by_name[self.names[c]]
            ends = self.starts[c] + np.cumsum([r.bytes for r in own], dtype=np.int64)
            self.known[c] = ([int(self.starts[c]), *map(int, ends)], [r.key for r in own])

    def boundary(self, position: int, ahead: int = 0) -> int:
        """The last group boundary at or before ``position``; ``ahead``: the next lookups' likely distance."""
        if position >= self.total:
            return self.total
        if self.cell_at(position) not in self.known:
            self.fetch([position + k * ahead for k in range(16 if ahead else 1)])
        ends = self.known[self.cell_at(position)][0]
        return ends[bisect_right(ends, position) - 1]

    def key_before(self, boundary: int) -> str:
        """The key of the group that ends at ``boundary``."""
        self.fetch([boundary - 1])
        ends, keys = self.known[self.cell_at(boundary - 1)]
        return keys[ends.index(boundary) - 1]


def _fits(line: GroupLine, capacity: int, shards: int) -> bool:
    at = 0
    for _ in range(shards):
        at = line.boundary(at + capacity, capacity)
    return at == line.total


def _cuts(line: GroupLine, shards: int) -> list[int]:
    """Ends of all shards but the last."""
    low = max(-(-line.total // shards), line.largest)
    high = low + line.largest
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(line, middle, shards) else (middle + 1, high)
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = line.boundary(at + -(-(line.total - at) // (left + 1)))
        rest, most = even, line.boundary(at + low)
        for _ in range(left):
            rest = line.boundary(rest + low)
        at = even if rest == line.total else most
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 length plus 1; a null text has none and groups
    with the empty one.  ``slot`` numbers a shard's rows from 0.  The shards'
    sums of sizes are near equal (law ``bytes``); only a group larger than an
    even share makes its shard larger.  ``grown_shard`` is null: this law moves
    rows when the number of shards changes.
    """
    text = whole_text(text_column).cast("binary")
    rows = saved(docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("key")), "shard-rows")
    groups = saved(rows.groupBy("key").agg(F.sum("size").alias("bytes"))
                   .withColumn("cell", F.substring("key", 1, CELL_DIGITS)), "shard-groups")
    line = GroupLine(groups)
    shard = F.lit(0)
    for cut in _cuts(line, shards) if line.total else []:
        if cut:
            shard = shard + (F.col("key") > line.key_before(cut)).cast("int")
        else:
            shard = shard + 1
    placed = numbered(rows.withColumn("shard", shard), "shard", ["doc_id", "key"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
