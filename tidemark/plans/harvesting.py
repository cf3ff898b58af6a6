"""Harvest planning jobs: status, freshness, ranges, requests and readiness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import status as S
from tidemark.operators.manifest import listings
from tidemark.plans.metadata import inventory
from tidemark.sources.inventory import flatten_request_responses as flatten_responses
from tidemark.sources.tables import read_table

# The planning clock of the published reports.
AS_OF = dt.datetime(2024, 9, 20, tzinfo=dt.timezone.utc)


def _status(spark: SparkSession, root: str) -> DataFrame:
    return S.current_status(read_table(spark, root, "status_events"))


def _tracked(spark: SparkSession, root: str) -> DataFrame:
    return S.tracked_streams(read_table(spark, root, "harvest_config"))


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """One current status record per stream, folded from the partial-write log."""
    return _status(spark, root)


def stream_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Lag and verdict for every tracked stream."""
    return S.stream_freshness(_tracked(spark, root), _status(spark, root), inventory(spark, root))


def incremental_ranges(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Time range still to request per tracked stream."""
    return S.incremental_ranges(_tracked(spark, root), _status(spark, root), inventory(spark, root), as_of)


def discontinued_streams(spark: SparkSession, root: str) -> DataFrame:
    """Tracked streams missing from the latest inventory."""
    return S.discontinued_streams(_tracked(spark, root), inventory(spark, root))


def plan_harvest_requests(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Verdict, request range, refresh and discontinued flags of every tracked stream."""
    tracked, status, inv = _tracked(spark, root), _status(spark, root), inventory(spark, root)
    fresh = S.stream_freshness(tracked, status, inv)
    ranges = S.incremental_ranges(tracked, status, inv, as_of)
    gone = S.discontinued_streams(tracked, inv).select("stream_id", F.lit(True).alias("_gone"))
    state = S.state_of(tracked, status).select("stream_id", F.col("last_refresh").isNull().alias("refresh"))
    req = F.col("verdict") == "request"
    return (fresh.join(ranges, "stream_id").join(state, "stream_id").join(gone, "stream_id", "left")
            .select("stream_id", "verdict",
                    F.when(req, F.col("range_start")).alias("range_start"),
                    F.when(req, F.col("range_end")).alias("range_end"),
                    "refresh", F.coalesce("_gone", F.lit(False)).alias("discontinued")))


def discontinued_status_writes(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Status-log rows that mark every discontinued stream."""
    return S.discontinued_writes(discontinued_streams(spark, root), as_of)


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each data request mapped to the earliest request sharing its key."""
    return S.dedupe_requests(read_table(spark, root, "request_log"))


def rank_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Accepted estimates ranked by stream size; refusals unranked."""
    return S.rank_estimates(read_table(spark, root, "request_log"), inventory(spark, root))


def estimate_report(spark: SparkSession, root: str) -> DataFrame:
    """Readable size and duration of every estimate, or its refusal message."""
    return S.estimate_report(read_table(spark, root, "request_log"))


def flatten_request_responses(spark: SparkSession, root: str) -> DataFrame:
    """Request id, URLs, size and time of every request answer; errors passed through."""
    return flatten_responses(read_table(spark, root, "request_log"))


def check_request_readiness(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Verdict for every open data request."""
    entries = listings(read_table(spark, root, "catalog_documents")).select("stream_id", "result_set", "name")
    return S.check_request_readiness(_status(spark, root), entries, as_of)
