"""Sharding, mixing and fingerprints against plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_rows, prose
from tidemark.llm import fingerprints
from tidemark.llm.fingerprints import fingerprint_documents
from tidemark.llm.mixing import mix_sources, mixed
from tidemark.llm.sharding import assign_shards, smallest_capacity_cuts


def smallest_by_trying(sizes, shards):
    """Smallest capacity of contiguous parts, by trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        parts, room = 1, capacity
        for size in sizes:
            if size > room:
                parts, room = parts + 1, capacity
            room -= size
        if parts <= shards:
            return capacity


def test_cuts_reach_the_smallest_capacity(spark):
    rng = random.Random(4)
    for count, shards in ((1, 4), (30, 4), (400, 7)):
        # Keys close together make several groups share a bin at first.
        sizes = {rng.randrange(1 << 44): rng.choice((1, 5, 60)) for _ in range(count)}
        cuts = smallest_capacity_cuts(spark.createDataFrame(list(sizes.items()), "key long, size long"), shards)
        edges = [0, *cuts, 1 << 62]
        parts = [sum(s for k, s in sizes.items() if a <= k < b) for a, b in zip(edges, edges[1:])]
        assert len(parts) <= shards
        assert max(parts) == smallest_by_trying([sizes[k] for k in sorted(sizes)], shards)


def test_shards_keep_equal_texts_and_number_slots(spark):
    rows = odd_rows()
    found = assign_shards(documents(spark, rows), shards=4).collect()
    assert len(found) == len(rows)
    slots, homes = defaultdict(list), defaultdict(set)
    texts = defaultdict(list)
    for i, text, _ in rows:
        texts[i].append(text or "")
    for r in found:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
        assert (r["size"], r.text_crc32) in {(len(t.encode()) + 1, zlib.crc32(t.encode())) for t in texts[r.doc_id]}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in homes.values())
    assert assign_shards(documents(spark, [])).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, prose(i, rng.choice((5, 40, 300))), rng.choice(("a", "b", "c", None))) for i in range(600)]
    rows += [(i, prose(i, 50), "tiny") for i in range(600, 603)]
    table = documents(spark, rows)
    first, again = ({r.doc_id: r for r in mix_sources(table.repartition(n)).collect()} for n in (3, 5))
    assert first == again
    totals, taken, targets = defaultdict(int), defaultdict(int), {}
    for i, text, source in rows:
        r = first[i]
        assert r["size"] == len(text.split()) and 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        totals[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    assert abs(sum(targets.values()) - sum(totals.values())) < 1e-6
    assert targets["tiny"] <= 3 * totals["tiny"]
    for source, weight in (("a", 1), ("b", 2), ("c", 3)):
        assert abs(taken[source] - targets[source]) <= 300
        assert abs(targets[source] / weight - targets["a"]) < 1e-6 or targets[source] == 3 * totals[source]
    repeats = {r.doc_id: r["count"] for r in mixed(table).groupBy("doc_id").count().collect()}
    assert repeats == {i: r.copies for i, r in first.items() if r.copies}


def test_mix_of_odd_rows(spark):
    rows = odd_rows()
    assert mix_sources(documents(spark, rows)).count() == len(rows)
    assert mix_sources(documents(spark, [])).count() == 0


def test_fingerprints_of_edited_and_next_texts(spark):
    rows = [r for r in odd_rows() if r[0] is not None and r[0] != 3] + [(3, prose(3, 60), "s0"), (27, prose(26, 400), "s0"),
                                                                         (28, prose(26, 400), "s0")]
    found = {r.doc_id: r for r in fingerprint_documents(documents(spark, rows)).collect()}
    ordered = sorted((i, t or "") for i, t, _ in rows)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1
    assert found[27].near_next == 1 and found[27].fingerprint == found[28].fingerprint
    assert found[5].near_next < 0.1
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_sketches_merge_and_estimate(spark):
    a, b = prose(1, 4000), prose(2, 4000)
    row = spark.createDataFrame([(a, b, a + " | " + b)], "a string, b string, both string").select(
        *[fingerprints.sketch(F.col(c)).alias(c) for c in ("a", "b", "both")]).select(
        fingerprints.resemblance(fingerprints.merged(F.col("a"), F.col("b")), F.col("both")).alias("same"),
        fingerprints.containment(F.col("a"), F.col("both")).alias("inside"),
        fingerprints.distinct_shingles(F.col("both")).alias("n")).first()
    assert row.same > 0.95 and row.inside > 0.7
    assert 5500 < row.n < 10500
