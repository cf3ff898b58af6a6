"""Building the stored archive: one validated, ordered, seam-free series per stream.

The per-file decision table is sent to the observation rows, which stay where they were read
unless their file holds copies of rows or there are very many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecodec import month_label, seconds_since_1900
from tidemark.operators import granules as G
from tidemark.operators import variables as V
from tidemark.session import cut_lineage

ARCHIVE_COLUMNS = ["stream_id", "file_name", "row_idx", "file_seq", "time", "time_raw", "deployment"]
VARIABLE_COLUMNS = ["obs_id", "lat", "lon", "scalars", "flags", "vectors"]

# Largest number of files whose decisions are sent to every task; for more, rows are dealt out by file.
MOST_FILES_SENT = 250_000


class ArchiveBuild:
    """Outputs of a load; the row-level parts are planned on first use.

    files: accepted files with ``file_seq``, raw times at both ends and ``drop_first``.
    rejected: rejected files with a ``reason``.
    seams: dropped boundary rows.
    decisions: the per-file decision table applied to the rows (checkpointed).
    rows: stored rows with decoded time and cleaned, conformed, aligned variables.
    kept: stored rows before variable cleaning (raw maps), with ``file_seq``.
    shapes: variable names and array lengths of the accepted files (checkpointed).

    ``prior_files`` and ``prior_shapes`` are those of an archive that the load is appended
    to; they decide which shape of a variable and which dimension is the stored one.
    """

    def __init__(self, observations: DataFrame, granule_attrs: DataFrame, files: DataFrame, rejected: DataFrame,
                 seams: DataFrame, prior_files: DataFrame | None = None, prior_shapes: DataFrame | None = None,
                 few_files: bool = False, any_copies: bool = True):
        self._observations = observations
        self._granule_attrs = granule_attrs
        self.files = files
        self.rejected = rejected
        self.seams = seams
        self._prior_files = prior_files
        self._prior_shapes = prior_shapes
        self._placing = {"few_files": few_files, "any_copies": any_copies}
        self._decisions = None
        self._shapes = None

    @property
    def shapes(self) -> DataFrame:
        if self._shapes is None:
            self._shapes = cut_lineage(V.stored_shapes(self._observations, self.files))
        return self._shapes

    @property
    def decisions(self) -> DataFrame:
        if self._decisions is None:
            known, shapes = self.files.select(*G.FILE_KEY, "file_seq"), self.shapes
            if self._prior_shapes is not None:
                known = known.unionByName(self._prior_files.select(*G.FILE_KEY, "file_seq"))
                shapes = shapes.unionByName(self._prior_shapes)
            self._decisions = cut_lineage(file_decisions(self.files, shapes, self._granule_attrs, known))
        return self._decisions

    @property
    def rows(self) -> DataFrame:
        # The inner join with the accepted files drops rows of non-data files,
        # so no per-row name check is needed here.
        return apply_file_decisions(self._observations, self.decisions, **self._placing)

    @property
    def kept(self) -> DataFrame:
        files = self.files.select(*G.FILE_KEY, "file_seq", "drop_first", "landed_at", "has_copies")
        return (G.landed_rows(self._observations, files, **self._placing).drop("drop_first", "landed_at")
                .withColumn("time", seconds_since_1900(F.col("time_raw"))))


def _clean(value, fill):
    return F.when(F.isnan(value) | (value == fill), F.lit(None).cast("double")).otherwise(value)


def apply_file_decisions(observations: DataFrame, decisions: DataFrame, few_files: bool = False, any_copies: bool = True
                         ) -> DataFrame:
    """Join landed rows with the per-file decision table and apply every decision.

    Only rows of the file's earliest landing are kept, each once. ``decisions`` has
    stream_id, file_name, file_seq, landed_at, drop_first, has_copies, fills,
    plans, drop_scalars and drop_vectors. See :func:`granules.landed_rows` for the two flags.
    """
    kept = G.landed_rows(observations, decisions, few_files, any_copies)
    fills = F.col("fills")
    scalars = F.transform_values("scalars", lambda k, v: _clean(v, F.try_element_at(fills, k)))
    scalars = F.map_filter(scalars, lambda k, v: ~F.coalesce(F.array_contains(F.col("drop_scalars"), k), F.lit(False)))
    flags = F.transform_values(
        "flags", lambda k, v: F.when(v.cast("double") == F.try_element_at(fills, k), F.lit(None).cast("int")).otherwise(v))

    def align(k, arr):
        plan = F.try_element_at(F.col("plans"), k)
        placed = F.when(plan.isNull(), arr).otherwise(F.transform(plan, lambda p: F.get(arr, p)))
        fill = F.try_element_at(fills, k)
        return F.transform(placed, lambda x: _clean(x, fill))

    vectors = F.map_filter(F.transform_values("vectors", align),
                           lambda k, v: ~F.coalesce(F.array_contains(F.col("drop_vectors"), k), F.lit(False)))
    return kept.select(
        "stream_id", "file_name", "row_idx", F.col("file_seq").cast("int").alias("file_seq"),
        seconds_since_1900(F.col("time_raw")).alias("time"), "time_raw", "deployment",
        "obs_id", "lat", "lon", scalars.alias("scalars"), flags.alias("flags"), vectors.alias("vectors"),
        "ingested_at")


def file_decisions(files: DataFrame, shapes: DataFrame, granule_attrs: DataFrame, known: DataFrame) -> DataFrame:
    """Per accepted file: order, seam flag, fill values, alignment plans and dropped shapes.

    ``known`` and ``shapes`` also cover the files stored before, whose variables come first.

    Key sets and array lengths do not change when a row is repeated, so they
    come from one map-side-combined aggregate over the raw landed rows, whose
    small output is then restricted to the accepted files.
    """
    keysets = V.keysets_of(shapes)
    presence = V.variable_presence(keysets)
    kinds = V.stored_kinds(presence, known)
    mis = V.misaligned_variables(kinds)
    drops = mis.groupBy(*G.FILE_KEY).agg(
        F.collect_set("variable").alias("drop_both"))
    # Names whose stored kind is scalar never stay in the vectors map (and vice versa).
    wrong_map = (kinds.where(F.col("incoming_kind") == F.col("stored_kind"))
                 .groupBy(*G.FILE_KEY).agg(
                     F.collect_set(F.when(F.col("stored_kind") == "scalar", F.col("variable"))).alias("not_vector"),
                     F.collect_set(F.when(F.col("stored_kind") == "vector", F.col("variable"))).alias("not_scalar")))
    lengths = V.lengths_of(shapes)
    plans = V.alignment_plans(lengths, V.dimension_labels(granule_attrs), known)
    widths = (keysets.groupBy(*G.FILE_KEY).agg(F.max(F.size("scalar_keys")).alias("_ns"))
              .join(lengths.groupBy(*G.FILE_KEY).agg(F.sum("len").alias("_nv")), G.FILE_KEY, "left")
              .select(*G.FILE_KEY, (1 + F.col("_ns") + F.coalesce("_nv", F.lit(0))).alias("values_per_row")))
    plan_maps = plans.groupBy(*G.FILE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "plan"))).alias("plans"))
    fills = V.fill_values(granule_attrs)
    empty = F.array().cast("array<string>")
    return (files.select(*G.FILE_KEY, "file_seq", "landed_at", "drop_first", "has_copies", "n_rows")
            .join(drops, G.FILE_KEY, "left")
            .join(wrong_map, G.FILE_KEY, "left")
            .join(plan_maps, G.FILE_KEY, "left")
            .join(fills, G.FILE_KEY, "left")
            .join(widths, G.FILE_KEY, "left")
            .select(*G.FILE_KEY, "file_seq", "landed_at", "n_rows", "values_per_row", "drop_first", "has_copies",
                    "fills", "plans",
                    F.array_union(F.coalesce("drop_both", empty), F.coalesce("not_scalar", empty)).alias("drop_scalars"),
                    F.array_union(F.coalesce("drop_both", empty), F.coalesce("not_vector", empty)).alias("drop_vectors")))


def build_archive(observations: DataFrame, granule_attrs: DataFrame, prior_files: DataFrame | None = None,
                  order_cols: list[str] | None = None, skip_files: DataFrame | None = None,
                  prior_shapes: DataFrame | None = None) -> ArchiveBuild:
    """Load every landed data file of every stream.

    With ``prior_files`` (the per-file table of an existing archive: stream_id,
    file_name, file_seq, first_raw, last_raw) this is an append: files already
    stored are skipped, new files are numbered after each stream's stored
    maximum, and the first new file is stitched to the last stored one.
    ``prior_shapes`` tells the stored files' variables, so that a stored shape keeps its say.
    ``order_cols`` sets the file order (default: start stamp, then name).
    ``skip_files`` (stream_id, file_name) lists files already judged, such as
    earlier rejects, which a later landing must not bring back.
    """
    summary = G.file_summary(observations)
    if skip_files is not None:
        summary = summary.join(skip_files.select(*G.FILE_KEY), G.FILE_KEY, "left_anti")
    offset = predecessors = None
    if prior_files is not None:
        summary = summary.join(prior_files.select(*G.FILE_KEY), G.FILE_KEY, "left_anti")
        offset = prior_files.groupBy("stream_id").agg(F.max("file_seq").alias("seq_offset"))
        last = prior_files.join(offset.withColumnRenamed("seq_offset", "file_seq"), ["stream_id", "file_seq"])
        predecessors = last.select("stream_id", "file_name", "file_seq", "first_raw", "last_raw")
    summary = cut_lineage(G.judge_files(summary, granule_attrs))
    accepted, rejected = G.split_judged(summary)
    files = G.order_files(accepted, order_cols, offset)
    seams = G.seam_drops(files, predecessors)
    files = cut_lineage(
        files.join(seams.select(*G.FILE_KEY, F.lit(True).alias("drop_first")), G.FILE_KEY, "left")
        .withColumn("drop_first", F.coalesce("drop_first", F.lit(False))))
    seams = G.seam_drops(files.drop("drop_first"), predecessors)
    # Stored rows landed with their file, so an append needn't read what landed before its first file.
    first, last, count, any_copies = files.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at")),
                                               F.count(F.lit(1)), F.max("has_copies")).first()
    observations = observations.where(F.col("ingested_at").between(F.timestamp_micros(F.lit(first).cast("long")),
                                                                   F.timestamp_micros(F.lit(last).cast("long"))))
    return ArchiveBuild(observations, granule_attrs, files, rejected, seams, prior_files, prior_shapes,
                        few_files=count <= MOST_FILES_SENT, any_copies=bool(any_copies))


def archive_table(build: ArchiveBuild) -> DataFrame:
    """The seven documented columns of the stored archive."""
    return build.rows.select(*ARCHIVE_COLUMNS)


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", month_label(F.col("time")))
