"""Invented texts for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size int, key string, range int"


def prose(seed: int, words: int, stems: str = "ra me lo tin sak ve dor un pel ish") -> str:
    rng = random.Random(seed)
    parts = stems.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents(spark, rows):
    """Rows of (doc_id, text, source); further columns carry names that the operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, 1, "k", 2) for i, t, s in rows], SCHEMA)


def odd_rows():
    """Nulls, empty, blank, very long and repeated texts (made up for the tests)."""
    long = prose(9, 30_000)
    rows = [(i, prose(i, 60), f"s{i % 3}") for i in range(20)]
    return [*rows, (20, None, "s1"), (21, "", None), (22, " \n\t", "s1"), (23, long, "s2"), (None, prose(3, 60), "s0"),
            (24, "one", "s0"), (25, "one", "s0"), (3, prose(3, 60), "s0"), (26, "é漢🙂 \u00a0 x  y", "s2")]
