"""Finding stored streams in a storage listing."""

from __future__ import annotations

from tidemark.plans.metadata import discover_stream_tables
from tidemark.session import fresh_location


def test_only_complete_published_folders_of_known_instruments(spark):
    known, other = "RS01TEST-LJ01A-05-CTDPFA101", "RS01TEST-LJ01A-05-UNKNOWN01"
    keys = [f"{known}-streamed-a/.zmetadata", f"{known}-streamed-a/.zmetadata", f"{known}-streamed-b/.zattrs",
            f"{known}-streamed-c/time/.zmetadata", f"staging/{known}-streamed-d/.zmetadata", f"{other}-streamed-a/.zmetadata",
            f"{known}-streamed-a-copy/.zmetadata", f"{known}/.zmetadata", ".zmetadata", f"{known}-streamed-e/", None]
    root = fresh_location(spark, "listing-test")
    spark.createDataFrame([(k,) for k in keys], "object_key string").write.parquet(f"{root}/storage_listing.parquet")
    spark.createDataFrame([(known,)], "reference_designator string").write.parquet(f"{root}/instrument_streams.parquet")
    assert [tuple(r) for r in discover_stream_tables(spark, root).collect()] == [(f"{known}-streamed-a", known)]
