"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import fresh_location


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The plan after it starts from files that every executor can read, so a lost
    executor costs no recomputation of what came before, and Spark knows the
    table's size when it chooses how to join it.
    """
    location = fresh_location(df.sparkSession, label)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
