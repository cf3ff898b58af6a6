"""Hand-made cases for file validation, ordering, seams and variable reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import BASE, STREAM, attrs_for, file_name, files_of_times
from tidemark.operators.archive import build_archive
from tidemark.functions.timecodec import seconds_since_1900


def stored_hours(build):
    rows = build.rows.orderBy("file_seq", "row_idx").select("time").collect()
    return [int((r["time"] - BASE).total_seconds() // 3600) for r in rows]


def test_seam_row_of_the_next_file_is_dropped(spark):
    obs = files_of_times(spark, [[1, 2, 3], [3, 4]])
    build = build_archive(obs, attrs_for(spark, obs))
    assert stored_hours(build) == [1, 2, 3, 4]
    assert build.rows.where("file_seq = 1 and row_idx = 2").count() == 1


def test_wider_overlap_is_kept(spark):
    obs = files_of_times(spark, [[1, 2, 3], [2, 3, 4]])
    assert stored_hours(build_archive(obs, attrs_for(spark, obs))) == [1, 2, 3, 2, 3, 4]


def test_only_the_first_row_of_each_file_can_go(spark):
    obs = files_of_times(spark, [[1, 2], [2], [2, 2, 3]])
    assert stored_hours(build_archive(obs, attrs_for(spark, obs))) == [1, 2, 2, 3]


def test_file_with_missing_time_is_rejected_before_seams(spark):
    obs = files_of_times(spark, [[1, 2], [2, None, 5], [2, 6]])
    build = build_archive(obs, attrs_for(spark, obs))
    assert stored_hours(build) == [1, 2, 6]
    rejected = build.rejected.select("file_name", "reason").collect()
    assert [(r["file_name"], r["reason"]) for r in rejected] == [(file_name(1), "time")]


def test_non_gregorian_calendar_rejects_the_file(spark):
    obs = files_of_times(spark, [[1], [2]])
    attrs = attrs_for(spark, obs).withColumn(
        "attrs", F.when(F.col("file_name") == file_name(1), F.create_map(F.lit("calendar"), F.lit("julian")))
        .otherwise(F.col("attrs")))
    build = build_archive(obs, attrs)
    assert stored_hours(build) == [1]
    assert build.rejected.first()["reason"] == "calendar"


def test_repeated_landing_counts_once_and_uses_the_first_copy(spark):
    obs = files_of_times(spark, [[1, 2]])
    again = obs.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 3 DAYS")) \
        .withColumn("time_raw", F.when(F.col("row_idx") == 1, F.lit(float("nan"))).otherwise(F.col("time_raw")))
    both = obs.unionByName(again).unionByName(obs)
    build = build_archive(both, attrs_for(spark, obs))
    assert stored_hours(build) == [1, 2]
    assert build.rejected.count() == 0


def test_files_are_ordered_by_start_stamp_not_landing(spark):
    obs = files_of_times(spark, [[10, 11], [1, 2]])
    late_first = obs.withColumn("file_name", F.when(F.col("file_name") == file_name(0), F.lit(
        file_name(0).replace("20200101T000000.000000", "20200301T000000.000000"))).otherwise(F.col("file_name")))
    build = build_archive(late_first, attrs_for(spark, late_first))
    assert stored_hours(build) == [1, 2, 10, 11]


def test_names_of_other_streams_and_bad_shapes_are_ignored(spark):
    obs = files_of_times(spark, [[1]])
    foreign = obs.withColumn("file_name", F.lit(file_name(5, stream="RS01TEST-LJ01A-05-CTDPFA101-streamed-other")))
    backup = obs.withColumn("file_name", F.concat(F.col("file_name"), F.lit(".bak")))
    build = build_archive(obs.unionByName(foreign).unionByName(backup), attrs_for(spark, obs))
    assert build.rows.count() == 1


def test_time_decoding_keeps_microseconds(spark):
    df = spark.createDataFrame([(3621279600.283976,)], "t double")
    got = df.select(seconds_since_1900(F.col("t")).alias("ts")).first()["ts"]
    assert got == dt.datetime(2014, 10, 2, 23, 0, 0, 283976)


def test_new_variables_are_missing_for_earlier_rows(spark):
    def scalars(f, i):
        return {"a": 1.0, "b": 2.0} if f == 0 else {"a": 1.0, "c": 3.0}
    obs = files_of_times(spark, [[1], [5]], scalars=scalars)
    rows = build_archive(obs, attrs_for(spark, obs)).rows.orderBy("file_seq").collect()
    assert rows[0]["scalars"] == {"a": 1.0, "b": 2.0} and rows[1]["scalars"] == {"a": 1.0, "c": 3.0}


def test_variable_changing_shape_is_nulled_in_later_files(spark):
    def scalars(f, i):
        return {"v": 1.0} if f == 0 else {}

    def vectors(f, i):
        return {} if f == 0 else {"v": [1.0, 2.0]}
    obs = files_of_times(spark, [[1], [5]], scalars=scalars, vectors=vectors)
    rows = build_archive(obs, attrs_for(spark, obs)).rows.orderBy("file_seq").collect()
    assert rows[0]["scalars"] == {"v": 1.0}
    assert rows[1]["vectors"] == {} and rows[1]["scalars"] == {}


def _label_rows(labels_by_file):
    extra = []
    for f, labels in labels_by_file.items():
        extra.append((STREAM, file_name(f), "spec", "float64", ["time", "bin"], {}, None, None))
        extra.append((STREAM, file_name(f), "bin", "float64", ["bin"], {}, None, labels))
    return extra


def test_longer_axis_pads_older_rows(spark):
    def vectors(f, i):
        return {"spec": [7.0, 8.0]} if f == 0 else {"spec": [1.0, 2.0, 3.0]}
    obs = files_of_times(spark, [[1], [5]], vectors=vectors)
    attrs = attrs_for(spark, obs, _label_rows({0: [0.0, 1.0], 1: [0.0, 1.0, 2.0]}))
    rows = build_archive(obs, attrs).rows.orderBy("file_seq").collect()
    assert rows[0]["vectors"]["spec"] == [7.0, 8.0, None]
    assert rows[1]["vectors"]["spec"] == [1.0, 2.0, 3.0]


def test_shorter_axis_is_placed_by_label(spark):
    def vectors(f, i):
        return {"spec": [1.0, 2.0, 3.0]} if f == 0 else {"spec": [7.0, 9.0]}
    obs = files_of_times(spark, [[1], [5]], vectors=vectors)
    attrs = attrs_for(spark, obs, _label_rows({0: [0.0, 1.0, 2.0], 1: [0.0, 2.0]}))
    rows = build_archive(obs, attrs).rows.orderBy("file_seq").collect()
    assert rows[1]["vectors"]["spec"] == [7.0, None, 9.0]


def test_nan_and_fill_values_are_stored_as_null(spark):
    def scalars(f, i):
        return {"v": [1.0, float("nan"), -9999999.0][i]}
    obs = files_of_times(spark, [[1, 2, 3]], scalars=scalars)
    attrs = attrs_for(spark, obs, [(STREAM, file_name(0), "v", "float64", ["time"], {"_FillValue": "-9999999.0"},
                                    None, None)])
    rows = build_archive(obs, attrs).rows.orderBy("row_idx").collect()
    assert [r["scalars"]["v"] for r in rows] == [1.0, None, None]


def test_append_continues_numbering_and_stitches_to_the_stored_tail(spark):
    obs = files_of_times(spark, [[1, 2, 3], [3, 4], [4, 5]])
    attrs = attrs_for(spark, obs)
    first = build_archive(obs.where(F.col("file_name") != file_name(2)), attrs)
    prior = first.files.select("stream_id", "file_name", "file_seq", "first_raw", "last_raw")
    second = build_archive(obs, attrs, prior_files=prior)
    assert [r["file_seq"] for r in second.files.collect()] == [3]
    assert second.rows.count() == 1
    replay = build_archive(obs, attrs, prior_files=prior.unionByName(
        second.files.select("stream_id", "file_name", "file_seq", "first_raw", "last_raw")))
    assert replay.rows.count() == 0
