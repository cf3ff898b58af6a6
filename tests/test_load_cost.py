"""Loads read, shuffle and store no more than they need."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tests.builders import STREAM, attrs_for, files_of_times
from tidemark.operators import storage
from tidemark.operators.archive import build_archive
from tidemark.operators.granules import distinct_rows, file_summary, row_block


def plan_of(table, capsys) -> str:
    capsys.readouterr()
    table.explain("formatted")
    return capsys.readouterr().out


def test_each_stream_and_month_is_stored_in_one_file(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "VALUES_PER_PART", 100)
    rows = spark.range(0, 40_000, 1, 4).select(
        F.lit(STREAM).alias("stream_id"), F.timestamp_seconds(F.col("id") % 40 * 31 * 86400).alias("time"), F.lit(1).alias("file_seq"),
        F.col("id").cast("int").alias("row_idx"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "150k")
    try:
        storage.write_stream_table(rows, f"{tmp_path}/rows", 10_000, values=200_000)
    finally:
        spark.conf.unset(size)
    assert len(glob.glob(f"{tmp_path}/rows/*/*/*.parquet")) == len(glob.glob(f"{tmp_path}/rows/*/*")) == 40


def test_copies_count_once_without_a_group_per_row(spark, capsys):
    obs = files_of_times(spark, [list(range(130)), [129, 130]])
    obs = obs.unionByName(obs.where("row_idx % 2 = 0"))
    assert {r.n_rows for r in file_summary(obs).collect()} == {130, 2}
    assert "distinct row_idx" not in plan_of(file_summary(obs), capsys)
    build = build_archive(obs, attrs_for(spark, obs))
    assert sorted(r.n for r in build.shapes.collect()) == [1, 130]


def test_rows_of_a_file_combine_before_the_shuffle_wherever_they_lie(spark):
    obs = files_of_times(spark, [list(range(1100))])
    assert sorted(r.n for r in obs.groupBy(row_block()).agg(distinct_rows().alias("n")).collect()) == [76, 512, 512]
    gaps = obs.where("row_idx % 3 = 0")
    found = file_summary(gaps).first()
    assert (found.n_rows, found.has_copies) == (367, False)
    found = file_summary(gaps.unionByName(gaps.where("row_idx = 900"))).first()
    assert (found.n_rows, found.has_copies) == (367, True)


@pytest.mark.parametrize("part", ["rows", "kept"])
def test_append_reads_only_what_landed_with_its_files(spark, capsys, tmp_path, part):
    files_of_times(spark, [[1, 2], [2, 4], [5, 6]]).write.parquet(f"{tmp_path}/observations")
    obs = spark.read.parquet(f"{tmp_path}/observations")
    attrs = attrs_for(spark, obs)
    stored = build_archive(obs.where(F.col("file_name").contains("000000-")), attrs)
    build = build_archive(obs, attrs, prior_files=stored.files, prior_shapes=stored.shapes)
    rows = getattr(build, part)
    assert rows.count() == 3
    plan = plan_of(rows, capsys)
    assert "GreaterThanOrEqual(ingested_at" in plan


@pytest.mark.parametrize("copied", [False, True])
def test_only_rows_of_files_with_copies_are_dealt_out(spark, capsys, copied):
    obs = files_of_times(spark, [[1, 2], [2, 4]])
    obs = obs.unionByName(obs.where(F.col("file_name").contains("000000-"))) if copied else obs
    build = build_archive(obs, attrs_for(spark, obs))
    assert sorted((r.file_seq, r.row_idx) for r in build.rows.collect()) == [(1, 0), (1, 1), (2, 1)]
    assert plan_of(build.rows, capsys).count("Arguments: hashpartitioning(") == copied


def test_writers_of_many_small_files_share_the_work(spark, tmp_path):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.lit(STREAM).alias("stream_id"), F.timestamp_seconds(F.col("id") % 40 * 31 * 86400).alias("time"), F.lit(1).alias("file_seq"),
        F.col("id").cast("int").alias("row_idx"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    storage.write_stream_table(rows, f"{tmp_path}/rows", 100_000, values=5_000_000)
    written = glob.glob(f"{tmp_path}/rows/*/*/*.parquet")
    assert len(written) == 40
    assert len({name.split("/part-")[1][:5] for name in written}) > 1  # the number of the task that wrote it
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before
