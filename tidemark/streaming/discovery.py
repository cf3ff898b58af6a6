"""Streaming discovery of data files as catalog pages are fetched.

A streaming aggregate keeps, per (stream, file name), the earliest sighting
(fetched_at, then doc_id); its state lives in the checkpoint, so the result
does not depend on batch boundaries or restarts. Each batch's new or improved
sightings are handed on as the files to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.manifest import classify_entries, scan_file_catalog


def data_sightings(documents: DataFrame) -> DataFrame:
    """Data-file entries of XML pages, each with its page's fetch time."""
    entries = classify_entries(scan_file_catalog(documents, extra=("fetched_at",)))
    return entries.where(F.col("kind") == "data")


def first_sightings(entries: DataFrame) -> DataFrame:
    """Earliest sighting per (stream_id, name): smallest fetched_at, then doc_id."""
    first = F.min(F.struct("fetched_at", "doc_id", "result_set", "start_ts", "end_ts"))
    return entries.groupBy("stream_id", "name").agg(first.alias("s")).select(
        "stream_id", "name", F.col("s.fetched_at").alias("first_seen"), F.col("s.result_set").alias("result_set"),
        F.col("s.start_ts").alias("start_ts"), F.col("s.end_ts").alias("end_ts"), F.col("s.doc_id").alias("doc_id"))


def start_manifest_updates(spark: SparkSession, landing: str, schema: T.StructType, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch landed catalog pages; write each batch's new first sightings to ``target/batch=<id>``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    firsts = first_sightings(data_sightings(reader.parquet(landing)))

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return (firsts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("update").trigger(availableNow=True).start())


def current_sightings(spark: SparkSession, target: str) -> DataFrame:
    """Final first sightings: the best sighting any batch reported for each file."""
    rows = spark.read.parquet(target).withColumnRenamed("first_seen", "fetched_at")
    return first_sightings(rows).drop("doc_id")
