"""Current conditions: the newest value of every variable, kept up to date as loads reach the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.archive_store import COMMITS, stored

SCHEMA = ("stream_id string, variable string, time timestamp, value double, file_name string, row_idx int, file_seq int, "
          "batch long")


def latest_readings(values: DataFrame) -> DataFrame:
    """The value with the latest time per stream and variable; ties go to the later file, then the later row."""
    newest = F.max_by(F.struct("time", "value", "file_name", "row_idx", "file_seq"), F.struct("time", "file_seq", "row_idx"))
    return values.groupBy("stream_id", "variable").agg(newest.alias("newest")).select("stream_id", "variable", "newest.*")


def current_readings(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """Each stream's readings from the latest batch that touched it, of those ``before`` a given one if asked."""
    rows = spark.read.schema(SCHEMA).parquet(target)
    rows = rows if before is None else rows.where(F.col("batch") < before)
    latest = rows.groupBy("stream_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["stream_id", "batch"], "left_semi").where("variable is not null").drop("batch")


def refresh_readings(spark: SparkSession, touched: DataFrame, batch_id: int, archive: str, target: str) -> None:
    """Compare the rows of a batch's loads with the readings so far; what was stored before is not read again.

    Streams that a load replaced start afresh: all their stored rows come from that load or later ones.
    """
    touched = touched.where("stream_id is not null")
    streams = touched.groupBy("stream_id").agg(F.max("replaced").alias("replaced"))
    rows = stored(spark, archive, "rows", loads=touched)
    values = F.map_filter("scalars", lambda name, value: value.isNotNull())
    new = rows.select("stream_id", "time", "file_name", "row_idx", "file_seq", F.explode(values).alias("variable", "value"))
    if batch_id:
        kept = current_readings(spark, target, before=batch_id)
        new = latest_readings(new).unionByName(kept.join(streams.where("not replaced"), "stream_id", "left_semi"))
    # A stream left without values gets one row without a variable, which hides its earlier readings.
    streams.select("stream_id").join(latest_readings(new), "stream_id", "left").write.mode("overwrite").parquet(f"{target}/batch={batch_id}")


def start_latest_readings(spark: SparkSession, archive: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the archive's commits and update the readings of the streams each load touched."""
    reader = spark.readStream.schema(f"{COMMITS}, load string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(f"{archive}/commits").writeStream
            .foreachBatch(lambda df, number: refresh_readings(spark, df, number, archive, target))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
