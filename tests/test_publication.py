"""Releases of many outputs, file audits and daily parts. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from tests.compare import spark_rows
from tidemark.operators import publication
from tidemark.operators.publication import current_release, publish_outputs, published
from tidemark.session import fresh_location


def test_a_release_replaces_all_outputs_or_none(spark, monkeypatch):
    location = fresh_location(spark, "release-test")
    nested = spark.createDataFrame([(1, {"a": None}, [("x", None)]), (2, None, [])],
                                   "id long, cells map<string,string>, parts array<struct<name:string,size:int>>")
    empty = spark.createDataFrame([], "id long, name string")
    first = publish_outputs(spark, location, {"catalog": ("json", nested), "flat": ("parquet", nested), "none": ("parquet", empty)})
    assert spark_rows(first) == sorted([("catalog", "json", 2), ("flat", "parquet", 2), ("none", "parquet", 0)])
    for output in ("catalog", "flat"):
        assert spark_rows(published(spark, location, output)) == spark_rows(nested)
    assert published(spark, location, "none").columns == ["id", "name"]

    def fail(*_, **__):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(publication, "export_json", fail)
        with pytest.raises(RuntimeError):
            publish_outputs(spark, location, {"flat": ("parquet", nested.limit(1)), "catalog": ("json", nested)})
    assert published(spark, location, "flat").count() == 2
    publish_outputs(spark, location, {"flat": ("parquet", nested.limit(1))})
    assert published(spark, location, "flat").count() == 1 and current_release(spark, location).count() == 1
    with pytest.raises(KeyError):
        published(spark, location, "catalog")
