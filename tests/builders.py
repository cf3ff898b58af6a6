"""Small hand-built inputs in the shapes of the raw tables.

All rows are made up for the tests: stream keys, file names, times and values
only follow the documented formats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

STREAM = "RS01TEST-LJ01A-05-CTDPFA101-streamed-ctdpf_sample"
EPOCH_1900 = dt.datetime(1900, 1, 1)

OBS_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("row_idx", T.IntegerType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("time_raw", T.DoubleType()), T.StructField("deployment", T.IntegerType()),
    T.StructField("obs_id", T.StringType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("scalars", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("flags", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("vectors", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
])

ATTR_SCHEMA = T.StructType([
    T.StructField("attr_id", T.LongType()), T.StructField("stream_id", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("var_name", T.StringType()),
    T.StructField("dtype", T.StringType()), T.StructField("dims", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("list_attrs", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("coord_values", T.ArrayType(T.DoubleType())),
])

BASE = dt.datetime(2020, 1, 1)


def raw_seconds(ts: dt.datetime) -> float:
    return (ts - EPOCH_1900).total_seconds()


def file_name(seq: int, stream: str = STREAM, deployment: int = 1) -> str:
    start = BASE + dt.timedelta(days=seq)
    end = start + dt.timedelta(hours=12)
    return f"deployment{deployment:04d}_{stream}_{start:%Y%m%dT%H%M%S}.{seq:06d}-{end:%Y%m%dT%H%M%S}.nc"


def files_of_times(spark, groups: list[list], stream: str = STREAM, scalars=None, vectors=None):
    """One file per list of hour offsets (None is a missing time), landing in order."""
    rows = []
    for f, hours in enumerate(groups):
        name = file_name(f, stream)
        landed = BASE + dt.timedelta(days=400 + f)
        for i, h in enumerate(hours):
            raw = None if h is None else raw_seconds(BASE + dt.timedelta(hours=h))
            sc = {"v": float(i)} if scalars is None else scalars(f, i)
            vc = {} if vectors is None else vectors(f, i)
            rows.append((stream, name, i, landed, raw, 1, None, None, None, sc, {}, vc))
    return spark.createDataFrame(rows, OBS_SCHEMA)


def attrs_for(spark, obs, extra_rows=()):
    """A time variable row per file (Gregorian, default units) plus extra attribute rows."""
    names = sorted({(r["stream_id"], r["file_name"]) for r in obs.select("stream_id", "file_name").collect()})
    rows = []
    for i, (s, f) in enumerate(names):
        rows.append((i, s, f, "time", "float64", ["time"],
                     {"units": "seconds since 1900-01-01 0:00:00", "calendar": "gregorian"}, None, None))
    for j, r in enumerate(extra_rows):
        rows.append((1000 + j,) + tuple(r))
    return spark.createDataFrame(rows, ATTR_SCHEMA)
