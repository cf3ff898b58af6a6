"""Request outcomes and harvest attempts on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from tidemark.operators.attempts import harvest_attempts

START = dt.datetime(2024, 1, 1)


def minute(n):
    return START + dt.timedelta(minutes=n)


def request_log(spark, rows):
    return spark.createDataFrame([(i, "s" if i < 90 else "t", kind, minute(at), text) for i, kind, at, text in rows],
                                 "log_id long, stream_id string, kind string, requested_at timestamp, response_json string")


def test_attempts_of_a_shuffled_log_with_repeats(spark):
    writes = [(1, "s", 0, "still_waiting"), (2, "s", 1, "request_accepted"), (3, "s", 2, "still_waiting"), (4, "s", 3, "ready"),
              (5, "s", 3, "load_started"), (6, "s", 8, "finalized"), (7, "s", 9, "request_failed"), (8, "t", 0, "ready")]
    rows = [(i, s, minute(m), outcome) for i, s, m, outcome in writes] * 2
    random.Random(1).shuffle(rows)
    found = harvest_attempts(spark.createDataFrame(rows, "event_id long, stream_id string, written_at timestamp, outcome string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("s", 1, minute(1), "finalized", 1, minute(3), minute(8), 120.0, 300.0),
        ("s", 2, minute(9), "request_failed", 0, None, None, None, None)]
