"""Time coverage of stored streams, by value and by stored position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_coverage(rows: DataFrame) -> DataFrame:
    """min/max time, and the times at the first and last stored position, per stream.

    The positional last time is the high-water mark of incremental loads. All
    aggregates are fixed-width, so a hot stream is combined map-side.
    """
    pos = F.struct("file_seq", "row_idx")
    return rows.groupBy("stream_id").agg(
        F.min("time").alias("min_time"), F.max("time").alias("max_time"),
        F.min_by("time", pos).alias("first_time"), F.max_by("time", pos).alias("last_time"),
        F.count(F.lit(1)).alias("n_rows"))


def coverage_from_files(files: DataFrame) -> DataFrame:
    """The same coverage from the per-file table alone (one row per file).

    Only a file's row_idx 0 is ever dropped, and only when an earlier stored
    row has the same time, so per-file minima, maxima and end rows give the
    stream's values exactly; the row count subtracts the dropped rows.
    """
    from tidemark.functions.timecodec import seconds_since_1900
    return files.groupBy("stream_id").agg(
        F.min("file_start").alias("min_time"), F.max("file_end").alias("max_time"),
        F.min_by(seconds_since_1900(F.col("head_raw")), "file_seq").alias("first_time"),
        F.max_by(seconds_since_1900(F.col("last_raw")), "file_seq").alias("last_time"),
        F.sum(F.col("n_rows") - F.col("drop_first").cast("long")).alias("n_rows"))
