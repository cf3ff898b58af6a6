"""Contiguous shards of near-equal bytes that never part equal texts.

Equal texts form one atomic group. Groups are ordered by text hash, and the smallest
capacity for which a greedy walk needs no more than the wanted number of shards is
found by binary search. The walk runs on a histogram of the hash order, not on the
groups: wherever a cut could fall inside a bin, only that bin is split further, until
every possible cut lies between two groups. So the driver holds a bounded table at
any data size, and the capacity is the exact minimum.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

FIRST_BITS = 16
MORE_BITS = 8
ROWS_PER_BLOCK = 20_000

Bin = tuple[int, int, int]  # first key, last key, bytes; one key only: atomic


def _walk(bins: list[Bin], ends: list[int], capacity: int, shards: int, divisible: bool) -> list[int] | None:
    """Greedy cuts as positions in bytes, or None if more than ``shards`` shards are needed.

    ``divisible``: bins of several keys may be cut anywhere, which is at least as
    good as any real cut; else no bin is cut, which is at most as good.
    """
    cuts, at = [], 0
    for _ in range(shards):
        if at + capacity >= ends[-1]:
            return cuts
        i = bisect_right(ends, at + capacity)
        start = ends[i] - bins[i][2]
        reached = at + capacity if divisible and bins[i][0] != bins[i][1] else start
        if reached <= at:
            return None
        at = reached
        cuts.append(at)
    return None


def _smallest(bins: list[Bin], ends: list[int], shards: int, divisible: bool) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _walk(bins, ends, middle, shards, divisible) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _undecided(bins: list[Bin], ends: list[int], shards: int) -> list[int]:
    """Bins of several keys in which a cut of the best solution could fall."""
    low, high = (_smallest(bins, ends, shards, divisible) for divisible in (True, False))
    coarse = [i for i, (first, last, size) in enumerate(bins) if first != last and size * 4 > low]
    if coarse:
        return coarse
    found, earliest, latest = set(), 0, 0
    for _ in range(shards - 1):
        # The real cut lies at or after the uncut walk at the lowest capacity and
        # at or before the divisible walk at the highest.
        if earliest + low < ends[-1]:
            i = bisect_right(ends, earliest + low)
            earliest = ends[i] - bins[i][2]
        latest = min(latest + high, ends[-1])
        i = bisect_right(ends, earliest)
        while i < len(bins) and ends[i] - bins[i][2] < latest:
            if bins[i][0] != bins[i][1]:
                found.add(i)
            i += 1
    return sorted(found)


def _histogram(sizes: DataFrame, bits: int) -> list[Bin]:
    """Bytes of each range of keys that share their first ``bits`` bits, in key order."""
    rows = (sizes.groupBy(F.shiftright("key", 64 - bits).alias("bin"))
            .agg(F.min("key"), F.max("key"), F.sum("size")).collect())
    return sorted(tuple(row)[1:] for row in rows)


def smallest_capacity_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """First keys of the second and later shards. ``sizes`` has long columns ``key`` and ``size``."""
    bits = FIRST_BITS
    bins = _histogram(sizes, bits)
    if not bins:
        return []
    while True:
        ends = list(accumulate(size for _, _, size in bins))
        open_bins = _undecided(bins, ends, shards) if bits < 64 else []
        if not open_bins:
            cuts = _walk(bins, ends, _smallest(bins, ends, shards, False), shards, False)
            return [bins[bisect_right(ends, cut)][0] for cut in cuts]
        shift = 64 - bits
        wanted = sizes.sparkSession.createDataFrame([(bins[i][0] >> shift,) for i in open_bins], "bin long")
        bits = min(bits + MORE_BITS, 64)
        finer = _histogram(sizes.withColumn("bin", F.shiftright("key", shift)).join(wanted, "bin", "left_semi"), bits)
        replaced = set(open_bins)
        bins = sorted([b for i, b in enumerate(bins) if i not in replaced] + finer)


def assign_shards(documents: DataFrame, shards: int = 16, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Give every document a shard and a slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` (from 0)
    and ``slot`` (from 0 without gaps in its shard). The largest shard is as small as
    contiguous cuts in hash order allow. A null text counts as an empty one. Rows with
    equal texts, repeated rows and null ids included, share a shard; a text that alone
    exceeds an equal share fills a shard of its own. Some shards stay empty if there
    are fewer distinct texts than shards. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(documents.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    shard = F.lit(0)
    for first in smallest_capacity_cuts(rows.select("key", "size"), shards):
        shard = shard + (F.col("key") >= F.lit(first)).cast("int")
    # Slots are counted per block of a shard, then shifted by the blocks before it.
    blocks = max(shards, rows.count() // (shards * ROWS_PER_BLOCK))
    placed = rows.withColumn("shard", shard).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
                     .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "offsets")
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "key"))
    return (placed.withColumn("position", inside).join(offsets, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("position") - 1).alias("slot")))
