"""Hand-made cases for availability, status, planning, routing and catalog rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import BASE, STREAM, attrs_for, files_of_times, raw_seconds
from tidemark.functions.identity import group_code
from tidemark.operators import status as S
from tidemark.sources.inventory import route_inventory

UTC = dt.timezone.utc


def _times(spark, stamps, stream=STREAM):
    rows = [(stream, "f.nc", i, BASE, None if t is None else raw_seconds(t)) for i, t in enumerate(stamps)]
    return spark.createDataFrame(rows, "stream_id string, file_name string, row_idx int, ingested_at timestamp, "
                                       "time_raw double")


STATUS_COLS = ("event_id long, stream_id string, written_at timestamp, outcome string, set_fields array<string>, "
               "status string, process_status string, data_ready boolean, data_check boolean, data_response string, "
               "cloud_location string, requested_at timestamp, processed_at timestamp, start_date timestamp, "
               "end_date timestamp, last_refresh timestamp")


def _event(eid, written, fields, **values):
    cols = ["status", "process_status", "data_ready", "data_check", "data_response", "cloud_location",
            "requested_at", "processed_at", "start_date", "end_date", "last_refresh"]
    return (eid, STREAM, written, "x", fields) + tuple(values.get(c) for c in cols)


def test_explicit_null_wins_and_late_rows_land_by_time(spark):
    t0 = dt.datetime(2024, 1, 1)
    events = [
        _event(1, t0, ["last_refresh", "status"], last_refresh=t0, status="success"),
        _event(3, t0 + dt.timedelta(hours=2), ["last_refresh"], last_refresh=None),
        _event(2, t0 + dt.timedelta(hours=3), ["status"], status="pending"),
        _event(4, t0 + dt.timedelta(hours=1), ["status"], status="failed"),
        _event(4, t0 + dt.timedelta(hours=1), ["status"], status="failed"),
    ]
    rec = S.current_status(spark.createDataFrame(events, STATUS_COLS)).first()
    assert rec["last_refresh"] is None and rec["status"] == "pending"
    assert rec["data_ready"] is False and rec["data_check"] is False


def _freshness(spark, lag_seconds):
    end = dt.datetime(2024, 1, 1)
    status = spark.createDataFrame([(STREAM, "success", "success", True, False, end, end)],
                                   "stream_id string, status string, process_status string, data_ready boolean, "
                                   "data_check boolean, end_date timestamp, last_refresh timestamp")
    inv = spark.createDataFrame([(STREAM, end + dt.timedelta(seconds=lag_seconds))], "stream_id string, end_time timestamp")
    tracked = spark.createDataFrame([(STREAM,)], "stream_id string")
    return S.stream_freshness(tracked, status, inv).first()["verdict"]


def test_lag_above_one_minute_requests(spark):
    assert _freshness(spark, 60) == "skip"
    assert _freshness(spark, 61) == "request"


def _readiness(spark, age, names):
    as_of = dt.datetime(2024, 9, 20, tzinfo=UTC)
    status = spark.createDataFrame(
        [(STREAM, "pending", "https://dl.example.org/async_results/rs1/", as_of.replace(tzinfo=None) - age)],
        "stream_id string, status string, data_response string, requested_at timestamp")
    listing = spark.createDataFrame([(STREAM, "rs1", n) for n in names] or [(STREAM, "none", "x")],
                                    "stream_id string, result_set string, name string")
    return S.check_request_readiness(status, listing, as_of).first()["verdict"]


def test_request_readiness_at_exactly_two_days(spark):
    data = f"deployment0001_{STREAM}_20200101T000000-20200102T000000.nc"
    assert _readiness(spark, dt.timedelta(days=2), [data]) == "ready"
    assert _readiness(spark, dt.timedelta(days=2), []) == "failed"
    assert _readiness(spark, dt.timedelta(days=1), []) == "pending"
    assert _readiness(spark, dt.timedelta(days=1), ["status.txt"]) == "ready"


CATALOG = """<?xml version="1.0" encoding="UTF-8"?>
<catalog xmlns="http://www.example.org/catalog" name="c"><dataset name="rs" ID="rs">{entries}</dataset></catalog>"""


def _entry(name):
    return (f'<dataset name="{name}" ID="x/{name}" urlPath="x/{name}"><dataSize units="Kbytes">1.5</dataSize>'
            f'<date type="modified">2024-01-01T00:00:00Z</date></dataset>')


def test_disabled_instrument_with_raw_link_is_routed_twice(spark):
    rows = spark.createDataFrame(
        [("routing", 1, {"reference_designator": "RS01TEST-LJ01A-05-CTDPFA101 ", "iris_enabled": "FALSE",
                         "rds_link": "https://raw.example.org/x"})],
        T.StructType([T.StructField("tab", T.StringType()), T.StructField("row_pos", T.LongType()),
                      T.StructField("cells", T.MapType(T.StringType(), T.StringType()))]))
    assert sorted(r["route"] for r in route_inventory(rows).collect()) == ["m2m", "rawdata"]


def test_group_codes_prefer_leftmost_then_list_order(spark):
    df = spark.createDataFrame([("CAMHDA301",), ("RASFLA301",), ("ZZ",)], "part string")
    assert [r[0] for r in df.select(group_code(F.col("part"))).collect()] == ["CAMHD", "RASFL", None]
