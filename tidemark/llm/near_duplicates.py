"""Near-duplicate documents: an LSH forest links most, shared rare shingles find the rest, full sets decide.

Texts with equal shingle sets collapse into one class first, so thousands of exact
copies cost one row. Each class gets MinHash values and enters several sorted
orders ("trees"), every one led by other MinHash values. Neighbours in an order
that share a long enough common prefix are candidates. In a sparse region the
window reaches everything that shares the shortest allowed prefix; in a dense one it
only reaches those that share a longer one, so depth adapts to the region and the
work stays linear. Orders are range-partitioned with the id as the last sort key, so
even a region holding a third of all rows is spread over tasks.

The forest can miss a link, so its groups are then completed. All shingles have one
order, rare before common, as counted over the whole corpus. Two sets that are alike enough share a shingle near the
start of both, and its places bound how much they can share at all. Every pair from
different groups that passes this bound is compared; pairs within a group would add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import component_roots
from tidemark.llm.shingles import Shingler
from tidemark.llm.storage import stored

TREES = 16
LEAD = 5            # MinHash values that a candidate pair shares at least
DEPTH = 14          # MinHash values in a sort key
WINDOW = 128
BEST = 8
HASHES = 128
MARKS = 1 << 23     # bits of the filter for documents in pairs
SLACK = 0.1         # a candidate's estimate may fall this far below the threshold
COUNTERS = 1 << 22  # tell common shingles from rare ones
BLOCK = 1 << 14     # counters that travel together
PART = 2_000        # documents with one shingle that a task compares others with
SHORT = 5           # bytes of a shingle's hash that are kept to find pairs; equal ones only add comparisons

MULTIPLIERS = np.random.default_rng(20).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of each of the set's MinHash values."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        block = shingles[start:start + 2048]
        np.minimum(lowest, (MULTIPLIERS[:, None] * block[None, :]).min(axis=1), out=lowest)
    return lowest.astype(np.uint16)


def _counted(width: int):
    """How many shingles of the task's texts fall on each counter, in compressed blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # A set has no shingle twice, and two of them on one counter need only count once.
                    counts[shingler.distinct(text.as_buffer().to_pybytes()) % COUNTERS] += 1
        blocks = [(i, block) for i, block in enumerate(counts.reshape(-1, BLOCK)) if block.any()]
        yield pa.record_batch([pa.array([i for i, _ in blocks], pa.int32()),
                               pa.array([zstandard.compress(block.tobytes(), 1) for _, block in blocks], pa.binary())],
                              ["block", "counts"])
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the blocks that reach this task, read one by one."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            now = np.frombuffer(zstandard.decompress(counts.as_py()), np.uint32)
            sums[block] = sums.get(block, 0) + now.astype(np.int64)
    most = np.iinfo(np.uint32).max
    yield pa.record_batch([pa.array(list(sums), pa.int32()),
                           pa.array([np.minimum(s, most).astype(np.uint32).tobytes() for s in sums.values()], pa.binary())],
                          ["block", "counts"])


def shingle_counts(source: DataFrame, width: int) -> np.ndarray:
    """In how many texts of the whole corpus a shingle occurs, about: one counter serves many shingles.

    The counters take 16 MB at any size of the corpus. Rare shingles share them evenly, so a
    common one stands out once it is in more texts than the counters vary by, which grows with
    the square root of the corpus only.
    """
    counts = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint32)
    sums = (source.select("text").mapInArrow(_counted(width), "block int, counts binary")
            .repartition("block").mapInArrow(_added, "block int, counts binary"))
    for block, data in sums.collect():
        counts[block] = np.frombuffer(data, np.uint32)
    return counts.ravel()


class ShingleOrder:
    """One order of all shingles: by the texts on their counter, fewest first, then by hash.

    Any order gives the same links, a good one fewer comparisons.
    """

    def __init__(self, counts: np.ndarray, threshold: Fraction):
        self.counts = counts
        self.threshold = threshold

    def start(self, shingles: np.ndarray) -> np.ndarray:
        """The first shingles of an ascending set: any set alike enough has one of them."""
        shared = -(-len(shingles) * self.threshold.numerator // self.threshold.denominator)
        order = np.argsort(self.counts[shingles % COUNTERS], kind="stable")
        return shingles[order[:len(shingles) - shared + 1]]


def shortened(shingles: np.ndarray) -> bytes:
    return shingles.view(np.uint8).reshape(-1, 8)[:, :SHORT].tobytes()


def widened(data: pa.BinaryScalar) -> np.ndarray:
    short = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, SHORT)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :SHORT] = short
    return wide.view(np.int64).ravel()


def _sketches(width: int, counts, threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        order = ShingleOrder(counts.value, threshold)
        for batch in batches:
            sizes, keys, signatures, starts = [], [], [], []
            for text in batch.column(1):
                found = shingler.distinct(text.as_buffer().to_pybytes() if text.is_valid else None)
                sizes.append(len(found))
                if len(found):
                    weighted = found * (found >> np.uint64(7) | np.uint64(1))
                    keys.append(int(found.sum()).to_bytes(8, "big") + int(weighted.sum()).to_bytes(8, "big"))
                    signatures.append(minhash(found).tobytes())
                    starts.append(shortened(order.start(found)))
                else:
                    keys.append(None)
                    signatures.append(None)
                    starts.append(None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(signatures, pa.binary()), pa.array(starts, pa.binary())],
                                  ["id", "size", "class", "signature", "start"])
    return run


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per tree: its sort key is the signature read in the tree's own order."""
    rng = np.random.default_rng(7)
    own = HASHES // TREES
    columns = np.stack([np.concatenate((np.arange(t * own, t * own + own),
                                        rng.choice(np.delete(np.arange(HASHES), slice(t * own, t * own + own)),
                                                   DEPTH - own, replace=False))) for t in range(TREES)])
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            values = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16).reshape(part.num_rows, HASHES)
            keys = np.ascontiguousarray(values[:, columns].transpose(1, 0, 2)).tobytes()
            short = np.ascontiguousarray(values.astype(np.uint8)).tobytes()
            rows = part.num_rows * TREES
            yield pa.record_batch([
                pa.array(np.repeat(np.arange(TREES, dtype=np.int32), part.num_rows)),
                pa.array([keys[i:i + 2 * DEPTH] for i in range(0, rows * 2 * DEPTH, 2 * DEPTH)], pa.binary()),
                pa.array(np.tile(part.column(0).to_numpy(), TREES)),
                pa.array([short[i:i + HASHES] for i in range(0, part.num_rows * HASHES, HASHES)] * TREES, pa.binary()),
            ], ["tree", "key", "id", "signature"])


def _neighbours(threshold: float):
    """Candidates among the rows shortly before each row of a sorted order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                lead = np.frombuffer(b"".join(k[:2 * LEAD] for k in part.column(1).to_pylist()), np.uint16)
                now = [np.column_stack((part.column(0).to_numpy().astype(np.uint16), lead.reshape(-1, LEAD))),
                       part.column(2).to_numpy(),
                       np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8).reshape(-1, HASHES)]
                old = len(held[1]) if held else 0
                region, ids, signatures = [np.concatenate(x) for x in zip(held, now)] if held else now
                held = [region[-WINDOW:], ids[-WINDOW:], signatures[-WINDOW:]]
                rows = np.arange(old, len(ids))
                found = []
                for step in range(1, WINDOW + 1):
                    rows = rows[rows >= step]
                    rows = rows[(region[rows] == region[rows - step]).all(axis=1)]
                    if not len(rows):
                        break
                    alike = (signatures[rows] == signatures[rows - step]).mean(axis=1)
                    near = alike >= threshold - SLACK
                    found.append((rows[near], rows[near] - step, alike[near]))
                if not found:
                    continue
                a, b, alike = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((-alike, a))
                a, b = a[order], b[order]
                first = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1]))) if len(a) else a
                rank = np.arange(len(a)) - np.repeat(first, np.diff(np.append(first, len(a))))
                a, b = ids[a[rank < BEST]], ids[b[rank < BEST]]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return run


def _marks(ids: DataFrame) -> np.ndarray:
    """One bit per hash value that an id has: a megabyte at any size of the table."""
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1  # bitmap positions count from 1
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    marks = np.zeros(MARKS, bool)
    for bucket, bits in rows.collect():
        marks[(bucket - 1) * 32768:bucket * 32768] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return np.packbits(marks)


def _sets(width: int, marks):
    """Full shingle sets of marked documents: all that are asked for, and a few more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((marks.value[place >> 3] >> (7 - (place & 7))) & 1 == 1))
            sets = [shingler.distinct(t.as_buffer().to_pybytes() if t.is_valid else None).tobytes()
                    for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _confirmed(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both * threshold.denominator >= (len(x) + len(y) - both) * threshold.numerator)
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _entries(threshold: Fraction):
    """One row per document and shingle at its start, with the size of the largest set that can still be alike enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                starts = [widened(s) for s in part.column(3)]
                counts = np.array([len(s) for s in starts])
                sizes = np.repeat(part.column(1).to_numpy(), counts)
                place = np.arange(len(sizes)) - np.repeat(np.cumsum(counts) - counts, counts)
                # Sets that share s shingles are alike enough if their sizes add up to s (1 + t) / t at most.
                most = (sizes - place) * (threshold.numerator + threshold.denominator) // threshold.numerator - sizes
                yield pa.record_batch([pa.array(np.concatenate(starts)), pa.array(np.repeat(part.column(0).to_numpy(), counts)),
                                       pa.array(sizes), pa.array(most), pa.array(np.repeat(part.column(2).to_numpy(), counts))],
                                      ["shingle", "id", "size", "most", "root"])
    return run


def _possible(threshold: Fraction):
    """Pairs that can be alike enough by the number of shingles that their starts share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for size_a, size_b, start_a, start_b in zip(*(c.to_pylist() for c in batch.columns[2:4]), *batch.columns[4:6]):
                x, y = widened(start_a), widened(start_b)
                # What both share beyond the start that ends first lies in the rest of that set.
                most = np.isin(x, y).sum() + max(size_a - len(x), size_b - len(y))
                keep.append(most * (threshold.numerator + threshold.denominator) >= (size_a + size_b) * threshold.numerator)
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _pairs_between_groups(classes: DataFrame, roots: DataFrame, threshold: Fraction) -> DataFrame:
    """All pairs from different groups that can be alike enough by the places of a shared shingle."""
    entries = (classes.join(roots, "id", "left").select("id", "size", F.coalesce("root", "id").alias("root"), "start")
               .mapInArrow(_entries(threshold), "shingle long, id long, size long, most long, root long"))
    # The smaller set of a pair must allow for one of its own size.
    meeting = stored(entries.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                                    F.max(F.col("most") - F.col("size")).alias("room"))
                     .where("low < high and room >= 0").select("shingle"), "meeting")
    entries = stored(entries.join(meeting, "shingle"), "entries")
    # Of each pair one is outside the shingle's largest group: those few go to every part of the others.
    largest = (entries.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
               .agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.ceil(F.sum("n") / PART).alias("parts")))
    entries = entries.join(stored(largest, "largest"), "shingle")
    few = (entries.where("root != largest").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .select("shingle", "part", *(F.col(c).alias(f"few_{c}") for c in ("id", "size", "most", "root"))))
    pairs = stored(entries.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).join(few, ["shingle", "part"])
                   .where("root != few_root and size <= few_most and few_size <= most and (root = largest or id < few_id)")
                   .select(F.least("id", "few_id").alias("a"), F.greatest("id", "few_id").alias("b")).distinct(), "met")
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    starts = stored(classes.select("id", "size", "start").join(met, "id", "left_semi"), "starts")
    for end in ("a", "b"):
        pairs = pairs.join(starts.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}"),
                                         F.col("start").alias(f"start_{end}")), end)
    return (pairs.select("a", "b", "size_a", "size_b", "start_a", "start_b")
            .mapInArrow(_possible(threshold), "a long, b long").distinct())


def _links(source: DataFrame, pairs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Pairs whose full shingle sets are alike enough."""
    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "asked")
    marks = source.sparkSession.sparkContext.broadcast(_marks(asked))
    # Texts stay where they are; only the sets of documents in pairs travel.
    sets = stored(source.where("id is not null").withColumn("place", F.pmod(F.xxhash64("id"), F.lit(MARKS)))
                  .mapInArrow(_sets(width, marks), "id long, shingles binary")
                  .join(asked, "id", "left_semi").dropDuplicates(["id"]), "sets")
    return stored(pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
                  .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
                  .select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(threshold), "a long, b long"), "confirmed")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, threshold: str = "0.8") -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``threshold`` (Jaccard) or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept``
    (it is that document). All links are found, and each is confirmed on full sets.

    Texts without words (null, empty or blank) have empty sets and are linked with nothing.
    Rows that repeat an id and a text are linked with each other and share ``kept``. A row
    with a null id joins no group: ``component_id`` is null and ``kept`` true. Other
    columns are ignored. An empty table gives an empty result.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    limit = Fraction(threshold)
    counts = documents.sparkSession.sparkContext.broadcast(shingle_counts(source, shingle_words))
    sketches = stored(source.mapInArrow(_sketches(shingle_words, counts, limit),
                                        "id long, size long, class binary, signature binary, start binary"), "sketches")
    classes = stored(sketches.where("id is not null and class is not null").groupBy("class")
                     .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("signature").alias("signature"),
                          F.first("start").alias("start")), "classes")
    orders = classes.select("id", "signature").mapInArrow(_orders, "tree int, key binary, id long, signature binary")
    pairs = stored(orders.repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id")
                   .mapInArrow(_neighbours(float(limit)), "a long, b long").where("a != b").distinct(), "pairs")
    links = _links(source, pairs, shingle_words, limit)
    between = stored(_pairs_between_groups(classes, component_roots(links), limit), "between")
    roots = component_roots(links.union(_links(source, between, shingle_words, limit)))
    members = (classes.select("class", F.col("id").alias("first"))
               .join(roots.withColumnRenamed("id", "first"), "first", "left")
               .select("class", F.coalesce("root", "first").alias("root")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return (sketches.select("id", "size", "class").join(members, "class", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 5, threshold: str = "0.8") -> DataFrame:
    """Rows that stay when each group of near-duplicates keeps its smallest id, with all their columns.

    Rows that repeat an id and text stay once. Rows with a null id stay.
    """
    groups = stored(near_duplicates(documents, id_column, text_column, shingle_words, threshold), "groups")
    gone = stored(groups.where("not kept").select(F.col("doc_id").alias(id_column)).distinct(), "gone")
    repeated = stored(groups.where("kept and doc_id is not null").groupBy(F.col("doc_id").alias(id_column))
                      .agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    left = documents.join(gone, id_column, "left_anti")
    return (left.join(repeated, id_column, "left_anti")
            .unionByName(left.join(repeated, id_column, "left_semi").dropDuplicates([id_column, text_column]))
            .select(documents.columns))
