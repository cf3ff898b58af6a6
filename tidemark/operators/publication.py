"""Publishing many tables at once: readers see all outputs of one release, never a mixture.

Every release writes a folder of its own. It becomes current with its entry in ``releases``,
one file written last that also lists the outputs, their formats and record counts. A
release that fails stays unseen, and the next one takes the place of all outputs.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.storage import export_json, write_metadata_table

ENTRIES = "output string, format string, n_rows long, folder string, fields string"


def releases(spark: SparkSession, location: str) -> DataFrame:
    """One row per published release and output."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/releases")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], f"{ENTRIES}, release int")
    return spark.read.schema(f"{ENTRIES}, release int").parquet(f"{location}/releases")


def _read(spark: SparkSession, folder: str, form: str, schema) -> DataFrame:
    return spark.read.schema(schema).format(form).load(folder)


def publish_outputs(spark: SparkSession, location: str, outputs: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Write a release of all ``outputs`` (name to format, ``parquet`` or ``json``, and table) and return its entries.

    Counts are those of the written files. Two runs at the same time can't both publish: the
    later one fails at its last step, since the release already exists.
    """
    number = (releases(spark, location).agg(F.max("release")).first()[0] or 0) + 1
    attempt = uuid.uuid4().hex
    entries = []
    for name, (form, table) in outputs.items():
        folder = f"{location}/outputs/{attempt}/{name}"
        (export_json if form == "json" else write_metadata_table)(table, folder)
        entries.append((name, form, _read(spark, folder, form, table.schema).count(), folder, table.schema.json()))
    spark.createDataFrame(entries, ENTRIES).coalesce(1).write.parquet(f"{location}/releases/release={number}")
    return current_release(spark, location).select("output", "format", "n_rows")


def current_release(spark: SparkSession, location: str) -> DataFrame:
    """Entries of the newest release."""
    every = releases(spark, location)
    return every.join(every.agg(F.max("release").alias("release")), "release", "left_semi")


def published(spark: SparkSession, location: str, output: str) -> DataFrame:
    """One output of the newest release."""
    entry = current_release(spark, location).where(F.col("output") == output).first()
    if entry is None:
        raise KeyError(f"{output} is not published at {location}")
    return _read(spark, entry.folder, entry.format, StructType.fromJson(json.loads(entry.fields)))
