"""Data requests of a harvest: their outcomes, and from open requests to loaded streams and their status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import status as S
from tidemark.operators.archive_store import SCHEMAS, commit, logged, new_load, stored
from tidemark.operators.attempts import harvest_attempts, request_outcomes
from tidemark.operators.coverage import coverage_from_files
from tidemark.operators.manifest import listings
from tidemark.plans.harvesting import AS_OF
from tidemark.plans.loading import appended_build, publish_archive
from tidemark.session import cut_lineage, fresh_location
from tidemark.sources.tables import read_table

RESULT = ["stream_id", "outcome", "status", "process_status", "data_ready", "data_check", "start_date", "end_date",
          "processed_at", "last_refresh"]


def status_log(spark: SparkSession, location: str, events: DataFrame) -> DataFrame:
    """Earlier status writes and those that loads into the archive at ``location`` added."""
    added = logged(spark, location, "status")
    return events.select(added.columns).unionByName(added)


def process_requests(spark: SparkSession, events: DataFrame, documents: DataFrame, observations: DataFrame,
                     granule_attrs: DataFrame, location: str, as_of: dt.datetime) -> DataFrame:
    """Check all open requests, load the ready streams into the archive at ``location`` and log every outcome.

    Rows and log entries are published by the same commit: after a failure neither is there, and
    the next run does both. Requests that are settled are not open any more, so running again
    changes only those still waiting. Returns the checked streams' new status.
    """
    log = status_log(spark, location, events)
    status = cut_lineage(S.current_status(log))
    entries = listings(documents).select("stream_id", "result_set", "name")
    verdicts = cut_lineage(S.check_request_readiness(status, entries, as_of).where("verdict != 'skipped'"))
    ready = verdicts.where("verdict = 'ready'").select("stream_id")
    build = appended_build(spark, observations.join(ready, "stream_id", "left_semi"), granule_attrs, location)
    files = stored(spark, location, "files").join(ready, "stream_id", "left_semi").unionByName(build.files, allowMissingColumns=True)
    last_event = log.agg(F.max("event_id")).first()[0] or 0
    outcomes = S.request_outcomes(verdicts, status, coverage_from_files(files), as_of, last_event)
    publish_archive(spark, build, granule_attrs, location, events=outcomes)
    log = status_log(spark, location, events)
    last = log.groupBy("stream_id").agg(F.max_by("outcome", F.struct("written_at", "event_id")).alias("outcome"))
    return (S.current_status(log).join(verdicts.select("stream_id"), "stream_id", "left_semi")
            .join(last, "stream_id").select(*RESULT))


def process_ready_requests(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Settle the open data requests of the status log: load what is ready and record each outcome."""
    tables = [read_table(spark, root, name) for name in ("status_events", "catalog_documents", "observations", "granule_attrs")]
    return process_requests(spark, *tables, fresh_location(spark, "archive"), as_of)


def log_request_outcomes(spark: SparkSession, request_log: DataFrame, location: str) -> DataFrame:
    """Add the outcome of every decided estimate to the status log of the archive at ``location``; returns them all.

    A write's event id is -1 minus the estimate's ``log_id``: below zero and so never that of
    another write, and the same in every run, which therefore adds only outcomes not yet logged.
    """
    outcomes = cut_lineage(request_outcomes(request_log))
    writes = (outcomes.withColumn("event_id", -1 - F.col("log_id")).drop("log_id")
              .join(logged(spark, location, "status").select("event_id"), "event_id", "left_anti"))
    if not writes.isEmpty():
        load = new_load(spark, location)
        (spark.createDataFrame([], SCHEMAS["status"]).unionByName(writes, allowMissingColumns=True)
         .write.parquet(f"{location}/status/load={load}"))
        commit(spark, location, load, spark.createDataFrame([], "stream_id string, replaced boolean"))
    return outcomes


def record_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Log what became of every estimate and its data request."""
    return log_request_outcomes(spark, read_table(spark, root, "request_log"), fresh_location(spark, "archive"))


def trace_harvest_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt to harvest a stream, with its waiting and loading time and how it ended."""
    return harvest_attempts(read_table(spark, root, "status_events"))
