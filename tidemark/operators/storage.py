"""Writing and reading stored stream tables (Parquet, zstd, partitioned by stream and month)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timecodec import month_label
from tidemark.operators.archive_store import stored

# Byte budget of one stored piece, and the row cap of a compacted piece.
PIECE_BUDGET_BYTES = 100 * 1024 * 1024
COMPACT_PIECE_ROWS = 1_209_600

# Values in one part of the rows on their way to the writers, and the largest number of parts.
VALUES_PER_PART = 500_000
MOST_PARTS = 2000

# Up to this size adaptive execution merges such parts into one task. Writers spend their time on
# starting files, one per stream and month, so work is shared out in far smaller tasks than usual.
WRITER_TASK_BYTES = 4 * 1024 * 1024


def round_down_two_digits(n: int) -> int:
    """Round a positive integer down to two significant digits (12345 -> 12000)."""
    if n < 100:
        return max(n, 1)
    scale = 10 ** (int(math.log10(n)) - 1)
    return (n // scale) * scale


def rows_per_piece(values_per_row: int, budget: int = PIECE_BUDGET_BYTES, item_size: int = 8) -> int:
    """ceil(budget / values / item size), rounded down to two significant digits."""
    return round_down_two_digits(math.ceil(budget / max(values_per_row, 1) / item_size))


def stored_size(decisions: DataFrame) -> tuple[int, int]:
    """Largest number of stored values per row (time, each scalar, each array element), and their number in all rows.

    Read from the per-file decision table (one row per file), not from the rows.
    """
    size = decisions.agg(F.max("values_per_row").alias("widest"), F.sum(F.col("values_per_row") * F.col("n_rows")).alias("all")).first()
    return int(size["widest"] or 1), int(size["all"] or 0)


def writer_parts(spark: SparkSession, values: int) -> int:
    """Into how many parts rows are dealt for writing, given the number of their stored values.

    Adaptive execution merges small parts, but splits a large one across all of its streams and
    months, each of which then gets a file per split. Parts are kept so small that only a
    stream-month that is large by itself is split.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(math.ceil(values / VALUES_PER_PART), MOST_PARTS))


@contextmanager
def writer_tasks(spark: SparkSession, values: int) -> Iterator[int]:
    """The number of parts to deal rows into; while they are written, tasks are kept small."""
    parts, setting = writer_parts(spark, values), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    usual = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    # Parts hold more than usual once there are MOST_PARTS of them, and must not be split for that.
    size = WRITER_TASK_BYTES * max(1, math.ceil(values / parts / VALUES_PER_PART))
    spark.conf.set(setting, f"{min(size, usual)}b")
    try:
        yield parts
    finally:
        spark.conf.set(setting, before)


def write_stream_table(rows: DataFrame, path: str, max_rows_per_piece: int, mode: str = "overwrite", values: int = 0) -> int:
    """Write rows partitioned by stream and UTC month, time-sorted, zstd-compressed.

    A rebalance on (stream_id, month) lets adaptive execution split a hot
    stream-month over several writer tasks and merge small ones, without a
    sampling pass over the data; each file holds one stream and one month and
    is sorted by time. ``values`` is the number of values to store, if known (see
    :func:`writer_parts`). Returns the row cap used per piece.
    """
    staged = rows.withColumn("month", month_label(F.col("time")))
    with writer_tasks(rows.sparkSession, values) as parts:
        (staged.hint("rebalance", parts, "stream_id", "month")
         .sortWithinPartitions("stream_id", "month", "time", "file_seq", "row_idx")
         .write.mode(mode)
         .option("compression", "zstd")
         .option("maxRecordsPerFile", max_rows_per_piece)
         .partitionBy("stream_id", "month")
         .parquet(path))
    return max_rows_per_piece


def write_batch(rows: DataFrame, path: str, max_rows_per_piece: int) -> None:
    """Write rows of many streams side by side, sorted by stream, month and time, zstd-compressed.

    For loads that bring a few rows of each stream, which would otherwise become a small file per
    stream and month every time. Rows are not dealt out; the statistics in the files tell readers
    where a stream or month lies.
    """
    (rows.withColumn("month", month_label(F.col("time")))
     .sortWithinPartitions("stream_id", "month", "time", "file_seq", "row_idx")
     .write.option("compression", "zstd").option("maxRecordsPerFile", max_rows_per_piece).parquet(path))


def read_stream_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; partition values are read as text, never type-guessed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("recursiveFileLookup", "false").parquet(path)


def stored_schema(rows: DataFrame) -> T.StructType:
    """Schema of a stored table written from ``rows`` (partition columns as strings, last)."""
    fields = [f for f in rows.schema.fields if f.name not in ("stream_id", "month")]
    return T.StructType(fields + [T.StructField("stream_id", T.StringType()), T.StructField("month", T.StringType())])


def compact_stream_table(rows: DataFrame, path: str, max_rows: int = COMPACT_PIECE_ROWS) -> None:
    """Rewrite rows into pieces of one stream each, sorted by time, at most ``max_rows`` rows."""
    (rows.hint("rebalance", "stream_id")
     .sortWithinPartitions("stream_id", "time", "file_seq", "row_idx")
     .write.mode("overwrite")
     .option("compression", "zstd")
     .option("maxRecordsPerFile", max_rows)
     .partitionBy("stream_id")
     .parquet(path))


def write_metadata_table(df: DataFrame, path: str, rows_per_file: int = 1000) -> int:
    """Overwrite a metadata table with max(1, floor(rows / rows_per_file)) files."""
    n = df.count()
    files = max(1, n // rows_per_file)
    df.repartition(files).write.mode("overwrite").parquet(path)
    return files


def export_json(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write nested records as JSON lines, keeping null fields."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def describe_stored_streams(spark: SparkSession, location: str) -> DataFrame:
    """Open every stream of a stored archive: its variables with type,
    dimensions and attributes, beside the stream's time coverage.

    Answered from the side tables written with the rows (``variables``, the
    last accepted file's variable rows, and ``coverage``), so opening reads no
    observation row. Byte-string and object variables and the ``obs`` index
    are not stored; ``obs`` in dimensions reads as ``time``.
    """
    from tidemark.operators.attributes import first_variable_rows
    variables = first_variable_rows(stored(spark, location, "variables", latest=True))
    dtype = F.coalesce(F.col("dtype"), F.lit(""))
    dropped = dtype.startswith("|S") | dtype.startswith("S") | dtype.isin("O", "object") | (F.col("var_name") == "obs")
    dims = F.transform(F.coalesce("dims", F.array().cast("array<string>")),
                       lambda d: F.when(d == "obs", F.lit("time")).otherwise(d))
    described = variables.where(~dropped).select(
        "stream_id", F.col("var_name").alias("variable"), "dtype", dims.alias("dims"), "attrs")
    coverage = stored(spark, location, "coverage", latest=True).select("stream_id", "min_time", "max_time", "n_rows")
    return described.join(coverage, "stream_id")
