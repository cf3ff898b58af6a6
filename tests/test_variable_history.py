"""Runs of scalar/array storage per stream variable, checked against a plain Python walk."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.variables import file_kinds, kind_runs

T0 = dt.datetime(2020, 1, 1)


def brute_runs(rows):
    """Walk each (stream, variable) in file order and cut a run at every change of kind."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[3]), []).append(r)
    for (stream, variable), items in groups.items():
        items.sort(key=lambda r: r[2])
        run, prev = 0, None
        for r in items:
            if r[4] != prev:
                run += 1
                out.append([stream, variable, run, r[4], 0, r[1], r[1], r[5], r[6]])
                prev = r[4]
            cur = out[-1]
            cur[4] += 1
            cur[6] = r[1]
            cur[7] = min(t for t in (cur[7], r[5]) if t is not None) if (cur[7] or r[5]) else None
            cur[8] = max(t for t in (cur[8], r[6]) if t is not None) if (cur[8] or r[6]) else None
    return sorted(tuple(x) for x in out)


def test_runs_match_a_plain_walk(spark):
    rng = random.Random(7)
    rows = []
    for s in range(3):
        for seq in range(1, 40):
            name = f"s{s}-file{seq:03d}.nc"
            start = T0 + dt.timedelta(days=seq) if seq % 11 else None  # odd row: unknown start time
            end = start + dt.timedelta(hours=5) if start else None
            for v in ("temp", "spec", "depth"):
                if rng.random() < 0.2:
                    continue  # the variable is absent from this file; it must not break a run
                kind = "vector" if rng.random() < (0.7 if v == "spec" else 0.1) else "scalar"
                rows.append((f"stream{s}", name, seq, v, kind, start, end))
    df = spark.createDataFrame(
        rows, "stream_id string, file_name string, file_seq int, variable string, kind string, "
              "file_start timestamp, file_end timestamp")
    got = sorted(tuple(r) for r in kind_runs(df).select(
        "stream_id", "variable", "run_no", "kind", "n_files", "first_file", "last_file",
        "first_time", "last_time").collect())
    assert got == brute_runs(rows)


def test_a_file_with_both_shapes_counts_as_scalar(spark):
    presence = spark.createDataFrame(
        [("a", "f1", "scalar", "x", 3), ("a", "f1", "vector", "x", 1), ("a", "f2", "vector", "x", 2),
         ("a", "f2", "flag", "x_qc", 2)],
        "stream_id string, file_name string, kind string, variable string, rows_with long")
    got = sorted(tuple(r) for r in file_kinds(presence).collect())
    assert got == [("a", "f1", "x", "scalar"), ("a", "f2", "x", "vector")]
