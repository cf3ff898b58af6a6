"""Streaming fold of status writes into the current status record of every stream.

State per stream holds, for every field, its value and the (written_at,
event_id) order of the write that set it. A write changes a field only when
it is later in that order than the stored one, so late and repeated rows land
exactly where their written_at places them, whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.status import STATUS_DEFAULTS, STATUS_FIELDS

TIMESTAMP_FIELDS = ("requested_at", "processed_at", "start_date", "end_date", "last_refresh")
BOOLEAN_FIELDS = ("data_ready", "data_check")


OUTPUT_SCHEMA = T.StructType(
    [T.StructField("stream_id", T.StringType())]
    + [T.StructField(f, T.TimestampType() if f in TIMESTAMP_FIELDS else
                     T.BooleanType() if f in BOOLEAN_FIELDS else T.StringType()) for f in STATUS_FIELDS]
    + [T.StructField("last_written", T.TimestampType())])

# State: per field its value, whether it was set, and the order (epoch micros, event id) of that write.
STATE_SCHEMA = T.StructType(
    [T.StructField(f"{f}_{part}", typ) for f in STATUS_FIELDS
     for part, typ in (("value", T.StringType()), ("set", T.BooleanType()), ("us", T.LongType()), ("id", T.LongType()))]
    + [T.StructField("last_written_us", T.LongType())])


def _to_text(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return str(v)


def _from_text(name: str, text):
    if text is None:
        return None
    if name in TIMESTAMP_FIELDS:
        return pd.Timestamp(int(text), unit="us")
    if name in BOOLEAN_FIELDS:
        return text.lower() == "true"
    return text


def fold_status(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge one stream's new writes into its stored record and emit the record.

    Field values arrive as text (timestamps as epoch microseconds), so the
    state has one fixed schema for every field.
    """
    if state.exists:
        stored = dict(zip([f.name for f in STATE_SCHEMA.fields], state.get))
    else:
        stored = {f.name: None for f in STATE_SCHEMA.fields}
    events = pd.concat(list(batches), ignore_index=True)
    events["_us"] = events["written_at_us"].astype("int64")
    for f in STATUS_FIELDS:
        named = events[events["set_fields"].map(lambda s: f in list(s) if s is not None else False)]
        if named.empty:
            continue
        top = named.sort_values(["_us", "event_id"]).iloc[-1]
        order = (int(top["_us"]), int(top["event_id"]))
        old = (stored[f"{f}_us"], stored[f"{f}_id"])
        if old[0] is None or order > (int(old[0]), int(old[1])):
            stored[f"{f}_value"] = _to_text(top[f])
            stored[f"{f}_set"] = True
            stored[f"{f}_us"], stored[f"{f}_id"] = order
    latest = int(events["_us"].max())
    if stored["last_written_us"] is None or latest > int(stored["last_written_us"]):
        stored["last_written_us"] = latest
    state.update(tuple(stored[f.name] for f in STATE_SCHEMA.fields))
    row = {"stream_id": key[0]}
    for f in STATUS_FIELDS:
        if stored[f"{f}_set"]:
            row[f] = _from_text(f, stored[f"{f}_value"])
        else:
            row[f] = STATUS_DEFAULTS.get(f)
    row["last_written"] = pd.Timestamp(int(stored["last_written_us"]), unit="us")
    yield pd.DataFrame([row], columns=[f.name for f in OUTPUT_SCHEMA.fields])


def start_status_tracking(spark: SparkSession, landing: str, schema: T.StructType, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Fold status writes as they land; each batch's updated records go to ``target/batch=<id>``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(landing)
    prepared = events.select(
        "stream_id", "event_id", "set_fields", F.unix_micros("written_at").alias("written_at_us"),
        *[F.col(f).cast("string").alias(f) if f in BOOLEAN_FIELDS else
          (F.unix_micros(f).cast("string").alias(f) if f in TIMESTAMP_FIELDS else F.col(f)) for f in STATUS_FIELDS])
    folded = prepared.groupBy("stream_id").applyInPandasWithState(
        fold_status, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return (folded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("update").trigger(availableNow=True).start())


def current_records(spark: SparkSession, target: str) -> DataFrame:
    """Each stream's record from the latest batch that updated it."""
    rows = spark.read.parquet(target)
    latest = rows.groupBy("stream_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["stream_id", "batch"], "left_semi").drop("batch")
