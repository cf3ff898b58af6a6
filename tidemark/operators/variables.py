"""Variables across files: schema drift, misaligned shapes and changing dimensions.

All rules are decided on small per-file tables (one row per file and
variable); the decisions are then applied to observation rows with map and
array higher-order functions inside the JVM, after a single join on the file key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.granules import distinct_rows, row_block

FILE_KEY = ["stream_id", "file_name"]


def _shape() -> list[Column]:
    """Variable names and array lengths of a row."""
    lens = F.array_sort(F.transform(F.map_entries("vectors"), lambda e: F.struct(e["key"].alias("variable"),
                                                                                F.size(e["value"]).alias("len"))))
    return [F.array_sort(F.map_keys("scalars")).alias("scalar_keys"), F.array_sort(F.map_keys("vectors")).alias("vector_keys"),
            F.array_sort(F.map_keys("flags")).alias("flag_keys"), lens.alias("vector_lens")]


def file_shapes(rows: DataFrame) -> DataFrame:
    """Row counts per file and distinct combination of variable names and array lengths.

    One map-side-combined aggregate over the rows; the output is about one
    row per file, and both :func:`keysets_of` and :func:`lengths_of` derive from it.
    """
    return rows.groupBy(*FILE_KEY, *_shape()).agg(F.count(F.lit(1)).alias("n"))


def stored_shapes(observations: DataFrame, files: DataFrame) -> DataFrame:
    """Shapes of the accepted ``files`` over the rows that a load stores: first landing, no repeated boundary row.

    Copies of a row count once. No row is shuffled for that: rows are marked in runs of 512.
    """
    shapes = observations.groupBy(*FILE_KEY, *_shape(), "ingested_at", (F.col("row_idx") == 0).alias("is_first"),
                                  row_block().alias("_block")).agg(distinct_rows().alias("n"))
    return (shapes.join(files.select(*FILE_KEY, "landed_at", "drop_first"), FILE_KEY)
            .where((F.col("ingested_at") == F.col("landed_at")) & ~(F.col("drop_first") & F.col("is_first")))
            .groupBy(*FILE_KEY, "scalar_keys", "vector_keys", "flag_keys", "vector_lens").agg(F.sum("n").alias("n")))


def keysets_of(shapes: DataFrame) -> DataFrame:
    return shapes.groupBy(*FILE_KEY, "scalar_keys", "vector_keys", "flag_keys").agg(F.sum("n").alias("n"))


def lengths_of(shapes: DataFrame) -> DataFrame:
    return (shapes.select(*FILE_KEY, F.explode("vector_lens").alias("v"))
            .groupBy(*FILE_KEY, F.col("v.variable").alias("variable")).agg(F.max("v.len").alias("len")))


def variable_presence(keysets: DataFrame) -> DataFrame:
    """One row per (file, kind, variable) with the number of the file's rows carrying it."""
    kinds = []
    for kind, col in (("scalar", "scalar_keys"), ("vector", "vector_keys"), ("flag", "flag_keys")):
        kinds.append(keysets.select(*FILE_KEY, F.lit(kind).alias("kind"),
                                    F.explode(col).alias("variable"), "n"))
    out = kinds[0].unionByName(kinds[1]).unionByName(kinds[2])
    return out.groupBy(*FILE_KEY, "kind", "variable").agg(F.sum("n").alias("rows_with"))


def vector_lengths(rows: DataFrame) -> DataFrame:
    """Largest array length per (file, vector variable)."""
    sizes = rows.select(*FILE_KEY, F.explode(F.transform_values("vectors", lambda k, v: F.size(v))).alias("variable", "len"))
    return sizes.groupBy(*FILE_KEY, "variable").agg(F.max("len").alias("len"))


def stored_kinds(presence: DataFrame, files: DataFrame) -> DataFrame:
    """Kind (scalar or vector) of each stream variable as it first appears in file order.

    A file holding the name in both maps counts as scalar.
    """
    sv = presence.where(F.col("kind").isin("scalar", "vector")).join(files.select(*FILE_KEY, "file_seq"), FILE_KEY)
    incoming = sv.groupBy("stream_id", "file_name", "file_seq", "variable").agg(
        F.min("kind").alias("incoming_kind"))  # 'scalar' < 'vector'
    first = incoming.groupBy("stream_id", "variable").agg(
        F.min_by("incoming_kind", "file_seq").alias("stored_kind"))
    return incoming.join(first, ["stream_id", "variable"])


def file_kinds(presence: DataFrame) -> DataFrame:
    """Kind (scalar or vector) each file gives each variable; both maps count as scalar."""
    return (presence.where(F.col("kind").isin("scalar", "vector"))
            .groupBy(*FILE_KEY, "variable").agg(F.min("kind").alias("kind")))  # 'scalar' < 'vector'


def kind_runs(kinds: DataFrame) -> DataFrame:
    """Runs of consecutive files (by ``file_seq``) in which a stream stores a variable in one kind.

    Input: one row per (file, variable) with ``kind``, ``file_seq``,
    ``file_start`` and ``file_end``. A run ends where the next file carrying
    the variable gives it the other kind; files without the variable do not
    break a run. The window runs over per-file rows only, never observation rows.
    """
    by_seq = Window.partitionBy("stream_id", "variable").orderBy("file_seq")
    changed = F.coalesce(F.lag("kind").over(by_seq) != F.col("kind"), F.lit(True)).cast("int")
    runs = kinds.withColumn("run", F.sum(changed).over(by_seq.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("stream_id", "variable", "run", "kind")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.min_by("file_name", "file_seq").alias("first_file"),
                 F.max_by("file_name", "file_seq").alias("last_file"),
                 F.min("file_start").alias("first_time"),
                 F.max("file_end").alias("last_time"))
            .withColumnRenamed("run", "run_no"))


def misaligned_variables(kinds: DataFrame) -> DataFrame:
    """Files that carry a variable in the other shape than the stored one."""
    return kinds.where(F.col("incoming_kind") != F.col("stored_kind"))


def fill_values(granule_attrs: DataFrame) -> DataFrame:
    """Per file, a map of variable name to its declared numeric fill value."""
    fill = F.col("attrs").getItem("_FillValue").try_cast("double")
    first_row = Window.partitionBy("stream_id", "file_name", "var_name").orderBy("attr_id")
    per_var = (granule_attrs.where(F.col("var_name").isNotNull())
               .withColumn("_r", F.row_number().over(first_row)).where("_r = 1")
               .select(*FILE_KEY, "var_name", fill.alias("fill"))
               .where(F.col("fill").isNotNull()))
    return per_var.groupBy(*FILE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("var_name", "fill"))).alias("fills"))


def dimension_labels(granule_attrs: DataFrame) -> DataFrame:
    """Per (file, variable on a second dimension): the dimension name and its labels."""
    first_row = Window.partitionBy("stream_id", "file_name", "var_name").orderBy("attr_id")
    attrs = (granule_attrs.where(F.col("var_name").isNotNull())
             .withColumn("_r", F.row_number().over(first_row)).where("_r = 1").drop("_r"))
    on_dim = attrs.where(F.size("dims") >= 2).select(*FILE_KEY, F.col("var_name").alias("variable"),
                                                     F.get(F.col("dims"), 1).alias("dimension"))
    coords = attrs.select(*FILE_KEY, F.col("var_name").alias("dimension"), F.col("coord_values").alias("labels"))
    return on_dim.join(coords, FILE_KEY + ["dimension"], "left")


def alignment_plans(lengths: DataFrame, labels: DataFrame, files: DataFrame) -> DataFrame:
    """Per (file, vector variable): source positions for every aligned position.

    In file order, M is the running largest length and A the labels of the
    first file that reached it. A file of length M keeps positions; a shorter
    file is placed by label on A (unmatched labels are lost). Every plan is
    padded with nulls to the stream's final length L.
    """
    df = (lengths.join(files.select(*FILE_KEY, "file_seq"), FILE_KEY)
          .join(labels.select(*FILE_KEY, "variable", "labels"), FILE_KEY + ["variable"], "left"))
    w_run = (Window.partitionBy("stream_id", "variable").orderBy("file_seq")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_prev = Window.partitionBy("stream_id", "variable").orderBy("file_seq")
    w_all = Window.partitionBy("stream_id", "variable")
    df = (df.withColumn("run_max", F.max("len").over(w_run))
            .withColumn("prev_max", F.lag("run_max").over(w_prev))
            .withColumn("is_record", F.col("prev_max").isNull() | (F.col("len") > F.col("prev_max")))
            .withColumn("ref_labels", F.last(F.when(F.col("is_record"), F.col("labels")), ignorenulls=True).over(w_run))
            .withColumn("final_len", F.max("len").over(w_all)))
    by_position = F.sequence(F.lit(0), F.col("len") - 1)
    by_label = F.transform(
        F.col("ref_labels"),
        lambda lab: F.when(F.array_position(F.col("labels"), lab) > 0,
                           (F.array_position(F.col("labels"), lab) - 1).cast("int")))
    core = (F.when((F.col("len") < F.col("run_max")) & F.col("labels").isNotNull() & F.col("ref_labels").isNotNull(),
                   by_label)
            .when(F.col("len") > 0, by_position)
            .otherwise(F.array().cast("array<int>")))
    pad = F.array_repeat(F.lit(None).cast("int"), F.greatest(F.col("final_len") - F.size(core), F.lit(0)))
    return df.select(*FILE_KEY, "variable", "file_seq", "len", "run_max", "final_len",
                     F.concat(core, pad).alias("plan"))
