"""Landed granules: de-duplicated rows, per-file summaries, rejection, order and seams.

Design: per-file decisions are brought to the observation rows, and only rows of files that
hold copies are shuffled to drop these. Every
order-dependent rule (file order, seams, schema drift) is resolved on the
per-file summary, which has one row per file, and joined back to the rows once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import data_file_parts
from tidemark.functions.timecodec import seconds_since_1900

ROW_KEY = ["stream_id", "file_name", "row_idx"]
FILE_KEY = ["stream_id", "file_name"]

# Calendars for which numeric times decode with the proleptic Gregorian rules.
GREGORIAN_CALENDARS = ("gregorian", "standard", "proleptic_gregorian")


def bad_time(raw: Column) -> Column:
    return raw.isNull() | F.isnan(raw)


def with_file_name_parts(df: DataFrame) -> DataFrame:
    """Add is_data, deployment_in_name, start_ts and end_ts parsed from file_name."""
    parts = data_file_parts(F.col("file_name"), F.col("stream_id"))
    return (df.withColumn("name_ok", parts["is_data"])
              .withColumn("name_deployment", parts["deployment"])
              .withColumn("start_ts", parts["start_ts"])
              .withColumn("end_ts", parts["end_ts"]))


def landed_rows(observations: DataFrame, files: DataFrame, few_files: bool = False, any_copies: bool = True) -> DataFrame:
    """One row per (stream_id, file_name, row_idx) that a load stores of the given files, with the files' columns.

    ``files`` tells each file's earliest landing, ``landed_at``, whether its first row is
    dropped, ``drop_first``, and whether that landing holds copies of rows, ``has_copies``. Only rows of
    files with copies are dealt out to drop them; without any (``any_copies``) that pass is left out.
    With ``few_files`` the table of files is sent to the rows, which then stay where they are.
    """
    def rows_of(some: DataFrame) -> DataFrame:
        # No row landed before its file; an equality would become a join key, by which rows are dealt out once more.
        return (observations.join(F.broadcast(some) if few_files else some, FILE_KEY)
                .where((F.col("ingested_at") <= F.col("landed_at")) & ~(F.col("drop_first") & (F.col("row_idx") == 0)))
                .drop("has_copies"))

    single = rows_of(files.where(~F.col("has_copies")))
    if not any_copies:
        return single
    ranked = rows_of(files.where("has_copies")).withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("ingested_at")))
    return single.unionByName(ranked.where(F.col("_copy") == 1).drop("_copy"))


def row_block() -> Column:
    """Number of the run of 512 rows of its file that a row belongs to.

    Runs are long enough for rows to combine before a shuffle even where those of a file lie far apart.
    """
    return F.shiftright("row_idx", 9)


def distinct_rows() -> Column:
    """How many rows of one such run are there, as an aggregate over 8 x 64 bits; copies of a row set the same bit."""
    word = F.shiftright("row_idx", 6).bitwiseAND(F.lit(7))
    marks = [F.bit_or(F.when(word == n, F.expr("shiftleft(1L, row_idx & 63)"))) for n in range(8)]
    return reduce(Column.__add__, [F.coalesce(F.bit_count(m), F.lit(0)) for m in marks])


def split_by_copies(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of files that hold each row once, rows of files that hold some row again).

    Only the latter need grouping by row. Files with copies are found without a group per row, and their keys sent to all tasks.
    """
    again = F.count(F.lit(1)) > distinct_rows()
    files = (observations.groupBy(*FILE_KEY, row_block().alias("_block")).agg(again.alias("_again")).where("_again")
             .select(F.col("stream_id").alias("_stream"), F.col("file_name").alias("_file")).distinct())
    same = F.col("stream_id").eqNullSafe(F.col("_stream")) & F.col("file_name").eqNullSafe(F.col("_file"))
    return observations.join(F.broadcast(files), same, "left_anti"), observations.join(F.broadcast(files), same, "left_semi")


def file_landings(observations: DataFrame) -> DataFrame:
    """Earliest landing time per file (an aggregate with map-side combine)."""
    return observations.groupBy(*FILE_KEY).agg(F.min("ingested_at").alias("landed_at"))


def file_summary(observations: DataFrame) -> DataFrame:
    """Per-file facts needed to validate, order and stitch files.

    Fixed-width hash aggregates with map-side combine, over five narrow
    columns: first per 512 rows of a landing, whose numbers are marked in bits, then per
    landing of a file, then per file keeping the earliest landing, so a file landed again later is judged by its first copy only.
    ``name_ok`` tells whether the name fully parses (stamps included); it is
    left for the caller to filter on the small result, so names are never
    parsed per row.
    first_raw is the raw time at row_idx 0, last_raw the raw time at the
    largest row_idx; n_rows counts distinct row_idx, has_copies tells whether rows are repeated. first_deployed and others_deployed
    tell whether row_idx 0 and any other row name a deployment.
    """
    deployed = F.col("deployment").isNotNull()
    per_block = observations.groupBy(*FILE_KEY, "ingested_at", row_block().alias("_block")).agg(
        distinct_rows().alias("_distinct"), F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(F.col("row_idx") == 0, deployed)).alias("first_deployed"),
        F.max(F.when(F.col("row_idx") != 0, deployed)).alias("others_deployed"),
        F.max(bad_time(F.col("time_raw")).cast("int")).alias("_bad"),
        F.max(F.when(F.col("row_idx") == 0, F.col("time_raw"))).alias("first_raw"),
        F.max_by("time_raw", "row_idx").alias("last_raw"),
        F.min_by("time_raw", "row_idx").alias("head_raw"),
        F.min(seconds_since_1900(F.col("time_raw"))).alias("file_start"),
        F.max(seconds_since_1900(F.col("time_raw"))).alias("file_end"))
    per_landing = per_block.groupBy(*FILE_KEY, "ingested_at").agg(
        F.sum("_distinct").alias("n_rows"), (F.sum("_rows") > F.sum("_distinct")).alias("has_copies"),
        F.max("first_deployed").alias("first_deployed"), F.max("others_deployed").alias("others_deployed"),
        F.max("_bad").cast("boolean").alias("has_bad_time"), F.max("first_raw").alias("first_raw"),
        F.max_by("last_raw", "_block").alias("last_raw"), F.min_by("head_raw", "_block").alias("head_raw"),
        F.min("file_start").alias("file_start"), F.max("file_end").alias("file_end"))
    facts = ["n_rows", "has_bad_time", "first_raw", "last_raw", "head_raw", "file_start", "file_end", "first_deployed",
             "others_deployed", "has_copies"]
    summary = per_landing.groupBy(*FILE_KEY).agg(
        *[F.min_by(c, "ingested_at").alias(c) for c in facts], F.min("ingested_at").alias("landed_at"))
    return with_file_name_parts(summary)


def calendar_rejects(granule_attrs: DataFrame) -> DataFrame:
    """Files whose time variable declares a non-Gregorian calendar."""
    cal = F.col("attrs").getItem("calendar")
    return (granule_attrs.where((F.col("var_name") == "time") & cal.isNotNull()
                                & ~cal.isin(*GREGORIAN_CALENDARS))
            .select(*FILE_KEY).distinct())


def coordinate_rejects(granule_attrs: DataFrame) -> DataFrame:
    """Files with a missing label on a non-time dimension coordinate."""
    has_null = F.exists(F.col("coord_values"), lambda x: x.isNull())
    return (granule_attrs.where(F.col("coord_values").isNotNull() & has_null)
            .select(*FILE_KEY).distinct())


def judge_files(summary: DataFrame, granule_attrs: DataFrame, check_coordinates: bool = False) -> DataFrame:
    """Tag every file of the summary with a rejection ``reason`` (null when accepted).

    Reasons, in priority order: ``time`` (a null or NaN raw time),
    ``calendar`` (non-Gregorian time axis) and, when asked, ``coordinate``.
    """
    cal = calendar_rejects(granule_attrs).withColumn("_bad_calendar", F.lit(True))
    tagged = summary.join(cal, FILE_KEY, "left")
    reason = (F.when(F.col("has_bad_time"), F.lit("time"))
               .when(F.col("_bad_calendar"), F.lit("calendar")))
    if check_coordinates:
        coord = coordinate_rejects(granule_attrs).withColumn("_bad_coord", F.lit(True))
        tagged = tagged.join(coord, FILE_KEY, "left")
        reason = reason.when(F.col("_bad_coord"), F.lit("coordinate"))
    return tagged.withColumn("reason", reason).drop("_bad_calendar", "_bad_coord")


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) parts of a judged file table; names that are not
    data-file names of their stream are in neither."""
    named = judged.where(F.col("name_ok"))
    accepted = named.where(F.col("reason").isNull()).drop("reason")
    rejected = named.where(F.col("reason").isNotNull())
    return accepted, rejected


def split_files(summary: DataFrame, granule_attrs: DataFrame, check_coordinates: bool = False
                ) -> tuple[DataFrame, DataFrame]:
    """Split the per-file summary into (accepted, rejected with a reason)."""
    return split_judged(judge_files(summary, granule_attrs, check_coordinates))


def order_files(accepted: DataFrame, order_cols: list[str] | None = None, offset: DataFrame | None = None
                ) -> DataFrame:
    """Number each stream's files from 1 (plus an optional per-stream offset).

    The window runs over the per-file table (one row per file), never over
    observation rows.
    """
    order_cols = order_cols or ["start_ts", "file_name"]
    w = Window.partitionBy("stream_id").orderBy(*[F.col(c).asc() for c in order_cols])
    ordered = accepted.withColumn("file_seq", F.row_number().over(w))
    if offset is not None:
        ordered = (ordered.join(offset, "stream_id", "left")
                   .withColumn("file_seq", (F.col("file_seq") + F.coalesce(F.col("seq_offset"), F.lit(0))).cast("int"))
                   .drop("seq_offset"))
    return ordered.withColumn("file_seq", F.col("file_seq").cast("int"))


def seam_drops(ordered: DataFrame, predecessors: DataFrame | None = None) -> DataFrame:
    """Files whose row_idx 0 repeats the last raw time of the previous file.

    ``ordered`` has stream_id, file_name, file_seq, first_raw and last_raw.
    ``predecessors`` (same columns) supplies earlier files, e.g. stored ones,
    that can precede the first file of ``ordered``. The previous file is found
    by an equi-join on (stream_id, file_seq - 1).
    """
    cols = ["stream_id", "file_name", "file_seq", "first_raw", "last_raw"]
    pool = ordered.select(*cols) if predecessors is None else predecessors.select(*cols).unionByName(ordered.select(*cols))
    prev = pool.select("stream_id", (F.col("file_seq") + 1).alias("file_seq"),
                       F.col("file_name").alias("prev_file_name"), F.col("last_raw").alias("prev_last_raw"))
    return (ordered.join(prev, ["stream_id", "file_seq"], "inner")
            .where(F.col("first_raw") == F.col("prev_last_raw"))
            .select("stream_id", "file_name", "file_seq", F.col("first_raw").alias("time_raw"), "prev_file_name"))
