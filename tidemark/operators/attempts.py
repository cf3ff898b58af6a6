"""Attempts to harvest a stream: their outcome from the request log, their course in the status log.

Both logs are small beside the data, with a few rows per attempt, and are read in order per stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecodec import utc_text_to_timestamp

# Outcomes that open an attempt.
STARTS = ["no_estimate", "request_failed", "request_accepted", "not_in_inventory"]

# Fields that each outcome of a request writes.
WRITTEN = {
    "no_estimate": ["status"],
    "request_failed": ["data_check", "data_ready", "data_response", "requested_at", "status"],
    "request_accepted": ["data_check", "data_ready", "data_response", "requested_at", "status"],
}


def harvest_attempts(events: DataFrame) -> DataFrame:
    """One row per attempt of the status log: its course, waits and durations in seconds.

    Repeated events count once and landing order does not matter. Writes before a stream's
    first attempt belong to none.
    """
    order = F.struct("written_at", "event_id")
    so_far = Window.partitionBy("stream_id").orderBy("written_at", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (events.select("event_id", "stream_id", "written_at", "outcome").dropDuplicates(["event_id"])
                .withColumn("attempt", F.count_if(F.col("outcome").isin(STARTS)).over(so_far).cast("int")))

    def first(outcome: str):
        return F.min(F.when(F.col("outcome") == outcome, F.col("written_at")))

    def seconds(start: str, end: str):
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)

    return (numbered.where("attempt > 0").groupBy("stream_id", "attempt")
            .agg(F.min("written_at").alias("started_at"), F.max_by("outcome", order).alias("last_outcome"),
                 F.count_if(F.col("outcome") == "still_waiting").alias("n_waits"),
                 first("ready").alias("ready_at"), first("finalized").alias("loaded_at"))
            .withColumn("wait_seconds", seconds("started_at", "ready_at"))
            .withColumn("load_seconds", seconds("ready_at", "loaded_at")))


def request_outcomes(request_log: DataFrame) -> DataFrame:
    """The status write that each estimate of the request log leads to.

    An estimate without a request id has failed by itself. Any other is decided by the request that follows
    it, before the stream's next estimate; while there is none, it has no row. Unreadable answers have no fields.
    """
    ordered = Window.partitionBy("stream_id").orderBy("requested_at", "log_id")
    answer = F.when(F.col("kind") == "request", F.struct("requested_at", "response_json"))
    decided = (request_log.where(F.col("kind").isin("estimate", "request")).withColumn("answer", F.lead(answer).over(ordered))
               .where("kind = 'estimate'"))
    refused = F.get_json_object("response_json", "$.requestUUID").isNull()
    reply = F.col("answer.response_json")
    accepted = F.get_json_object(reply, "$.allURLs").isNotNull()
    outcome = (F.when(refused, "no_estimate").when(F.col("answer").isNotNull(),
                                                   F.when(accepted, "request_accepted").otherwise("request_failed")))
    fields = F.create_map(*[x for name, written in WRITTEN.items() for x in (F.lit(name), F.array(*map(F.lit, written)))])
    taken, asked = F.col("outcome") == "request_accepted", F.col("outcome") != "no_estimate"
    return (decided.withColumn("outcome", outcome).where("outcome is not null")
            .select("log_id", "stream_id", F.when(asked, F.col("answer.requested_at")).otherwise(F.col("requested_at")).alias("written_at"),
                    "outcome", F.element_at(fields, F.col("outcome")).alias("set_fields"),
                    F.when(taken, "pending").otherwise("failed").alias("status"),
                    F.when(asked, F.lit(False)).alias("data_ready"), F.when(asked, taken).alias("data_check"),
                    F.when(taken, F.get_json_object(reply, "$.allURLs[1]")).alias("data_response"),
                    F.when(asked, utc_text_to_timestamp(F.get_json_object(reply, "$.request_dt"))).alias("requested_at")))
