from __future__ import annotations

import random
from fractions import Fraction

from tests.llm.texts import documents, odd_rows, prose
from tidemark.llm.components import component_roots
from tidemark.llm.near_duplicates import ShingleOrder, keep_one_of_each, near_duplicates, shingle_counts
from tidemark.llm.shingles import Shingler


def shingles(text, width):
    words = (text or "").encode().lower().split()  # ASCII white space and capitals only
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    """Components by comparing every pair."""
    sets = {i: shingles(t, width) for i, t, _ in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rows = odd_rows()
    for i in range(40):  # copies with more and more changed words
        words = prose(100, 200).split()
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(200)] = f"changed{rng.random()}"
        rows.append((100 + i, " ".join(words), "s0"))
    found = near_duplicates(documents(spark, rows), shingle_words=3, threshold="0.85").collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected(rows, 3, 85)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_partners_in_a_large_family_just_below_the_threshold(spark):
    rows = []
    for i in range(0, 400, 2):  # a long shared passage; every two documents also share a few words after it
        start = f"{prose(1, 200)} {prose(1000 + i, 8)}"
        rows += [(i + k, f"{start} {prose(5000 + i + k, 20)}", "s0") for k in (0, 1)]
    random.Random(4).shuffle(rows)
    groups = expected(rows, 5, 80)
    assert len({root for _, root in groups.values()}) == 200
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()} == groups


def test_shared_passages_come_last_in_the_order_of_shingles(spark):
    passage = prose(1, 60)
    rows = [(i, f"{prose(1000 + i, 150)} {passage if i % 3 == 0 else ''}", "s0") for i in range(300)] + odd_rows()
    counts = shingle_counts(documents(spark, rows).select("text"), 5)
    shared = Shingler(5).distinct(passage.encode())
    assert (counts[shared % len(counts)] >= 100).all()
    start = ShingleOrder(counts, Fraction("0.8")).start(Shingler(5).distinct(rows[0][1].encode()))
    assert not set(start.tolist()) & set(shared.tolist())


def test_filter_keeps_one_row_of_each_group_and_all_columns(spark):
    rows = odd_rows()
    table = documents(spark, rows)
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    groups = expected(rows, 5, 80)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i, (_, root) in groups.items() if i == root)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.id, r.root) for r in found) == [(i, 1) for i in range(2, 61)] + [(i, 100) for i in range(101, 140)]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
