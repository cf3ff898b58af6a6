"""Harvest state: current status per stream, freshness verdicts, request ranges and logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.identity import tracked_stream_id
from tidemark.functions.names import DATA_FILE_PATTERN, COMPLETION_MARKER
from tidemark.functions.timecodec import utc_date
from tidemark.operators.numbering import global_ordinal

STATUS_FIELDS = ["status", "process_status", "data_ready", "data_check", "data_response", "cloud_location",
                 "requested_at", "processed_at", "start_date", "end_date", "last_refresh"]

# Values of a field that no write has set yet.
STATUS_DEFAULTS = {"status": "unknown", "data_ready": False, "data_check": False}

# Lag (seconds) above which a loaded stream is requested again.
FRESHNESS_THRESHOLD_SECONDS = 60

# Age after which an open request without a completion marker is judged by its files.
REQUEST_TIMEOUT_SECONDS = 2 * 86400


def current_status(events: DataFrame) -> DataFrame:
    """Fold partial writes into one record per stream.

    For each field, the value of the latest write (written_at, then event_id)
    that names it wins, explicit nulls included. One hash aggregate per
    stream with map-side combine: ``max_by`` ignores writes that do not name
    the field because their ordering value is null.
    """
    ev = events.dropDuplicates(["event_id"])
    order = F.struct("written_at", "event_id")
    aggs = []
    for f in STATUS_FIELDS:
        named = F.array_contains("set_fields", f)
        aggs.append(F.max_by(F.col(f), F.when(named, order)).alias(f"_v_{f}"))
        aggs.append(F.max(named.cast("int")).alias(f"_s_{f}"))
    aggs.append(F.max("written_at").alias("last_written"))
    folded = ev.groupBy("stream_id").agg(*aggs)
    cols = []
    for f in STATUS_FIELDS:
        value = F.col(f"_v_{f}")
        if f in STATUS_DEFAULTS:
            value = F.when(F.col(f"_s_{f}") == 1, value).otherwise(F.lit(STATUS_DEFAULTS[f]))
        cols.append(value.alias(f))
    return folded.select("stream_id", *cols, "last_written")


def default_status(stream_ids: DataFrame) -> DataFrame:
    """Status records of streams never written: all defaults."""
    cols = []
    for f in STATUS_FIELDS:
        if f in STATUS_DEFAULTS:
            cols.append(F.lit(STATUS_DEFAULTS[f]).alias(f))
    return stream_ids.select("stream_id", *cols)


def tracked_streams(harvest_config: DataFrame) -> DataFrame:
    """Distinct stream keys of the harvest configurations, with their first config."""
    key = tracked_stream_id(F.col("instrument"), F.col("stream.method"), F.col("stream.name"))
    return harvest_config.groupBy(key.alias("stream_id")).agg(
        F.min_by(F.struct("config_name", "harvest_options"), "config_name").alias("_c")).select(
        "stream_id", F.col("_c.config_name").alias("config_name"), F.col("_c.harvest_options").alias("harvest_options"))


def state_of(tracked: DataFrame, status: DataFrame) -> DataFrame:
    """Tracked streams with their current status, defaults where none is stored."""
    j = tracked.join(status, "stream_id", "left")
    for f, v in STATUS_DEFAULTS.items():
        j = j.withColumn(f, F.coalesce(F.col(f), F.lit(v)))
    return j


def stream_freshness(tracked: DataFrame, status: DataFrame, inventory: DataFrame,
                     threshold_seconds: int = FRESHNESS_THRESHOLD_SECONDS) -> DataFrame:
    """Lag between source end and stored end, and the verdict skip, request, process or stalled."""
    src = inventory.select("stream_id", F.col("end_time").alias("source_end"), F.lit(True).alias("_in_inventory"))
    src = src.groupBy("stream_id").agg(F.max("source_end").alias("source_end"), F.max("_in_inventory").alias("_inv"))
    j = state_of(tracked, status).join(src, "stream_id", "left")
    lag = (F.unix_micros("source_end") - F.unix_micros("end_date")) / F.lit(1e6)
    verdict = (F.when(F.col("status") == "discontinued", "skip")
               .when(F.col("last_refresh").isNull(), F.when(F.col("data_check"), "process").otherwise("request"))
               .when(F.col("data_check"), "process")
               .when(~((F.col("status") == "success") & F.col("data_ready")), "stalled")
               .when(F.col("_inv").isNull() | F.col("source_end").isNull(), "skip")
               .when(F.coalesce(F.col("process_status") != "success", F.lit(True)), "process")
               .when(lag.isNull() | (lag > threshold_seconds), "request")
               .otherwise("skip"))
    return j.select("stream_id", lag.cast("double").alias("lag_seconds"), verdict.alias("verdict"))


def incremental_ranges(tracked: DataFrame, status: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Time range still to request per tracked stream."""
    src = inventory.groupBy("stream_id").agg(F.min("begin_time").alias("begin_time"), F.max("end_time").alias("end_time"))
    j = state_of(tracked, status).join(src, "stream_id", "left")
    loaded = F.col("end_date").isNotNull() & F.col("last_refresh").isNotNull()
    start = F.when(loaded, F.col("end_date")).otherwise(
        F.coalesce(F.col("harvest_options.custom_range.start"), F.col("begin_time")))
    end = F.when(loaded, F.lit(as_of).cast("timestamp")).otherwise(
        F.coalesce(F.col("harvest_options.custom_range.end"), F.col("end_time")))
    return j.select("stream_id", start.alias("range_start"), end.alias("range_end"))


def discontinued_streams(tracked: DataFrame, inventory: DataFrame) -> DataFrame:
    """Tracked streams missing from the latest inventory."""
    return tracked.join(inventory.select("stream_id"), "stream_id", "left_anti").select("stream_id", "config_name")


def discontinued_writes(discontinued: DataFrame, written_at) -> DataFrame:
    """Status-log rows marking each discontinued stream (status and last_refresh)."""
    return discontinued.select(
        "stream_id", F.lit(written_at).cast("timestamp").alias("written_at"), F.lit("not_in_inventory").alias("outcome"),
        F.array(F.lit("last_refresh"), F.lit("status")).alias("set_fields"),
        F.lit("discontinued").alias("status"), F.lit(written_at).cast("timestamp").alias("last_refresh"))


def minute_start(ts):
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * 60_000_000)


def month_start(ts):
    return F.timestamp_seconds(F.unix_date(F.trunc(utc_date(ts), "month")).cast("long") * 86400)


def dedupe_requests(request_log: DataFrame) -> DataFrame:
    """Map each data request to the earliest one sharing its key."""
    req = request_log.where(F.col("kind") == "request")
    key_start = F.when(F.col("refresh"), month_start(F.col("requested_at"))).otherwise(minute_start(F.col("requested_at")))
    keyed = req.select("log_id", "stream_id", "refresh", "requested_at", key_start.alias("key_start"))
    originals = keyed.groupBy("stream_id", "refresh", "key_start").agg(
        F.min_by("log_id", F.struct("requested_at", "log_id")).alias("original_log_id"))
    return (keyed.join(originals, ["stream_id", "refresh", "key_start"])
            .select("log_id", "stream_id", "key_start", "original_log_id",
                    (F.col("log_id") != F.col("original_log_id")).alias("reused")))


def rank_estimates(request_log: DataFrame, inventory: DataFrame) -> DataFrame:
    """Accepted estimates ranked by their stream's inventory row count, smallest first."""
    est = request_log.where(F.col("kind") == "estimate")
    rid = F.get_json_object("response_json", "$.requestUUID")
    counts = inventory.groupBy("stream_id").agg(F.max("count").alias("count"))
    j = est.select("log_id", "stream_id", rid.alias("request_id")).join(counts, "stream_id", "left") \
        .withColumn("accepted", F.col("request_id").isNotNull())
    acc = j.where("accepted").withColumn("_nulls_last", F.col("count").isNull())
    ranked = global_ordinal(acc, ["_nulls_last", "count", "stream_id", "log_id"], "rank").drop("_nulls_last")
    refused = j.where(~F.col("accepted")).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(refused).select("log_id", "stream_id", "request_id", "accepted", "count",
                                              F.col("rank").cast("int").alias("rank"))


def estimate_report(request_log: DataFrame) -> DataFrame:
    """Readable size and duration of every estimate, or the refusal message."""
    est = request_log.where(F.col("kind") == "estimate")
    js = F.col("response_json")
    ok = F.get_json_object(js, "$.requestUUID").isNotNull()
    mb = F.get_json_object(js, "$.sizeCalculation").try_cast("double") / F.lit(1024.0 ** 2)
    size_value = F.when(mb >= 1024, mb / 1024).otherwise(mb)
    size_unit = F.when(mb >= 1024, "GB").otherwise("MB")
    t = F.get_json_object(js, "$.timeCalculation").try_cast("double")
    tv = F.when(t < 60, t).when(t < 3600, F.floor(t / 60)).otherwise(F.floor(t / 3600)).cast("long")
    tu = (F.when(t < 60, "Seconds")
          .when(t < 3600, F.when(tv == 1, "Minute").otherwise("Minutes"))
          .otherwise(F.when(tv == 1, "Hour").otherwise("Hours")))
    return est.select(
        "log_id",
        F.when(ok, size_value).alias("size_value"), F.when(ok, size_unit).alias("size_unit"),
        F.when(ok, tv).alias("time_value"), F.when(ok & t.isNotNull(), tu).alias("time_unit"),
        F.when(~ok, F.get_json_object(js, "$.message.status")).alias("message"))


def check_request_readiness(status: DataFrame, listings: DataFrame, as_of,
                            timeout_seconds: int = REQUEST_TIMEOUT_SECONDS) -> DataFrame:
    """Label each open request ready, pending, failed or skipped.

    ``listings``: entries (stream_id, result_set, name) of each result set's latest page.
    """
    pending = status.where(F.col("status") == "pending")
    result_set = F.element_at(F.split(F.regexp_replace("data_response", "/+$", ""), "/"), -1)
    req = pending.select("stream_id", "data_response", "requested_at", result_set.alias("result_set"))
    data_name = F.col("name").rlike(DATA_FILE_PATTERN) & (F.regexp_extract("name", DATA_FILE_PATTERN, 2) == F.col("stream_id"))
    per_set = listings.groupBy("stream_id", "result_set").agg(
        F.max((F.col("name") == COMPLETION_MARKER).cast("int")).alias("_marker"),
        F.max(data_name.cast("int")).alias("_data"))
    j = req.join(per_set, ["stream_id", "result_set"], "left")
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("requested_at")
    young = F.col("requested_at").isNotNull() & (age < F.lit(timeout_seconds * 1_000_000))
    verdict = (F.when(F.col("data_response").isNull(), "skipped")
               .when(F.col("_marker") == 1, "ready")
               .when(young, "pending")
               .when(F.col("_data") == 1, "ready")
               .otherwise("failed"))
    return j.select("stream_id", "result_set", verdict.alias("verdict"))


def request_outcomes(verdicts: DataFrame, status: DataFrame, coverage: DataFrame, as_of, last_event: int) -> DataFrame:
    """Status-log entries for checked requests, each naming only the fields that it sets.

    ``verdicts`` (pending, failed or ready) and ``coverage`` of the loaded streams decide what is written; a ready
    stream gets one entry when its data are found and one for its load. Entries are dated ``as_of``,
    or like the stream's last entry if that is later, and numbered after ``last_event``, so that they count as its latest.
    """
    now = F.lit(as_of).cast("timestamp")
    known = status.select("stream_id", "last_refresh", "last_written")
    spans = coverage.select("stream_id", "first_time", "last_time", F.lit(True).alias("loaded"))
    values = {"status": "string", "process_status": "string", "data_ready": "boolean", "data_check": "boolean",
              "start_date": "timestamp", "end_date": "timestamp", "processed_at": "timestamp", "last_refresh": "timestamp"}

    def entry(outcome: str, **fields: Column) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), F.array(*map(F.lit, fields)).alias("set_fields"),
                        *[fields.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in values.items()])

    found = entry("ready", status=F.lit("success"), data_ready=F.lit(True))
    loaded = {"process_status": F.lit("success"), "data_check": F.lit(False), "start_date": F.col("first_time"),
              "end_date": F.col("last_time"), "processed_at": now}
    finalized = F.when(F.col("last_refresh").isNull(), entry("finalized", **loaded, last_refresh=now)).otherwise(entry("finalized", **loaded))
    empty = entry("finalize_failed", process_status=F.lit("failed"), processed_at=now)
    entries = (F.when(F.col("verdict") == "pending", F.array(entry(
                   "still_waiting", status=F.lit("pending"), data_ready=F.lit(False), data_check=F.lit(True))))
               .when(F.col("verdict") == "failed", F.array(entry("timed_out", status=F.lit("failed"), data_ready=F.lit(False))))
               .when(F.col("loaded"), F.array(found, finalized)).otherwise(F.array(found, empty)))
    return (verdicts.join(known, "stream_id").join(spans, "stream_id", "left")
            .select("stream_id", F.greatest(now, "last_written").alias("written_at"), F.explode(entries).alias("entry"))
            .select("stream_id", "written_at", "entry.*", *[F.lit(None).cast(kind).alias(name) for name, kind in (
                        ("data_response", "string"), ("cloud_location", "string"), ("requested_at", "timestamp"))],
                    (F.monotonically_increasing_id() + last_event + 1).alias("event_id")))
