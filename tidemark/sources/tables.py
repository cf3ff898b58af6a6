"""Access to the raw warehouse: one Parquet table per name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "observations", "granule_attrs", "catalog_documents", "instrument_streams",
    "stream_definitions", "deployment_events", "status_events", "request_log",
    "harvest_config", "asset_rows",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
