"""Instrument inventory, stream definitions, curated assets and request answers as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecodec import utc_text_to_timestamp

# Spreadsheet tabs loaded as asset tables (compared lower-cased).
ASSET_TABS = ("sites", "infrastructures", "instruments", "routing", "parameters", "arrays", "data_products",
              "vocabulary")

# Headers that always stay text, even when they read TRUE or FALSE.
TEXT_ONLY_HEADERS = ("wp_page", "wp_mapping")

# Global-range sheet columns A..G by position; H..J are dropped.
GLOBAL_RANGE_COLUMNS = ("reference_designator", "parameter_id_r", "parameter_id_t", "global_range_min",
                        "global_range_max", "data_level", "units")


def latest_inventory(instrument_streams: DataFrame) -> DataFrame:
    """The latest answer per instrument (copies of it collapse)."""
    latest = instrument_streams.groupBy("reference_designator").agg(F.max("fetched_at").alias("fetched_at"))
    return (instrument_streams.join(latest, ["reference_designator", "fetched_at"], "left_semi")
            .dropDuplicates(["reference_designator"]))


def definitions_by_name(stream_definitions: DataFrame) -> DataFrame:
    """One definition per stream name (the largest definition_id) with its parameter ids."""
    best = stream_definitions.groupBy("stream_name").agg(F.max("definition_id").alias("definition_id"))
    ids = F.transform(F.from_json("parameters_json", "array<struct<id:int>>"), lambda p: p["id"])
    return (stream_definitions.join(best, ["stream_name", "definition_id"], "left_semi")
            .select(F.col("stream_name").alias("stream"), "definition_id", "stream_type", "stream_content",
                    ids.alias("parameter_ids")))


def flatten_stream_inventory(instrument_streams: DataFrame, stream_definitions: DataFrame) -> DataFrame:
    """One row per instrument stream of the latest inventory, with its definition.

    The definitions join on the stream name; adaptive execution broadcasts
    them when their measured size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    inv = latest_inventory(instrument_streams)
    streams = inv.select("reference_designator", "platform_code", "mooring_code", "instrument_code",
                         F.posexplode("streams").alias("position", "s"))
    flat = streams.select(
        F.concat_ws("-", "reference_designator", "s.method", "s.stream").alias("stream_id"),
        "reference_designator", "platform_code", "mooring_code", "instrument_code",
        F.col("s.method").alias("method"), F.col("s.stream").alias("stream"), F.col("position").cast("int").alias("position"),
        F.col("s.count").alias("count"),
        utc_text_to_timestamp(F.col("s.beginTime")).alias("begin_time"),
        utc_text_to_timestamp(F.col("s.endTime")).alias("end_time"))
    defs = definitions_by_name(stream_definitions)
    return (flat.join(defs, "stream", "left")
            .select("stream_id", "reference_designator", "platform_code", "mooring_code", "instrument_code",
                    "method", "stream", "position", "definition_id", "stream_type", "stream_content",
                    F.coalesce("parameter_ids", F.array().cast("array<int>")).alias("parameter_ids"),
                    "count", "begin_time", "end_time"))


def _unwrap_value(element, field: str):
    """``field.value`` when the field is a JSON object, otherwise null."""
    raw = F.get_json_object(element, f"$.{field}")
    return F.when(F.trim(raw).startswith("{"), F.get_json_object(element, f"$.{field}.value"))


def flatten_parameters(stream_definitions: DataFrame) -> DataFrame:
    """One row per parameter element of every definition, repeats kept."""
    elements = stream_definitions.select(
        "definition_id", F.posexplode(F.from_json("parameters_json", "array<string>")).alias("position", "e"))

    def j(field):
        return F.get_json_object(F.col("e"), f"$.{field}")

    name = j("name")
    return elements.select(
        "definition_id", F.col("position").cast("int").alias("position"),
        j("id").try_cast("int").alias("pid"),
        F.when(name == "pressure_depth", F.lit("pressure")).otherwise(name).alias("name"),
        j("display_name").alias("parameter_name"), j("netcdf_name").alias("netcdf_name"),
        j("standard_name").alias("standard_name"), j("description").alias("description"),
        _unwrap_value(F.col("e"), "unit").alias("unit"),
        j("data_level").try_cast("int").alias("data_level"),
        _unwrap_value(F.col("e"), "data_product_type").alias("data_product_type"),
        j("data_product_identifier").alias("data_product_identifier"))


def load_asset_tables(asset_rows: DataFrame) -> DataFrame:
    """Long form of the allowed tabs: one row per sheet row and cell."""
    rows = asset_rows.where(F.lower("tab").isin(*ASSET_TABS)).dropDuplicates(["row_pos"])
    cells = rows.select(F.lower("tab").alias("table_name"), "row_pos", F.explode("cells").alias("column_name", "text"))
    value = F.when(F.col("text") != "", F.col("text"))
    text_only = F.col("column_name").isin(*TEXT_ONLY_HEADERS)
    flag = F.when(text_only, F.lit(None).cast("boolean")) \
        .when(F.col("text") == "TRUE", F.lit(True)).when(F.col("text") == "FALSE", F.lit(False))
    return cells.select("table_name", "row_pos", "column_name", value.alias("value"), flag.alias("flag"))


def asset_sheets(asset_rows: DataFrame) -> DataFrame:
    """Rows of the allowed tabs with all their cells, one per sheet row."""
    return (asset_rows.where(F.lower("tab").isin(*ASSET_TABS)).dropDuplicates(["row_pos"])
            .select(F.lower("tab").alias("table_name"), "row_pos", "cells"))


def write_asset_tables(asset_rows: DataFrame, path: str) -> None:
    """One stored table per allowed tab (a partition per lower-case tab name)."""
    load_asset_tables(asset_rows).write.mode("overwrite").partitionBy("table_name").parquet(path)


def asset_tab(asset_rows: DataFrame, tab: str) -> DataFrame:
    """Rows of one tab, one per sheet row, with the trimmed designator."""
    rows = asset_rows.where(F.col("tab") == tab).dropDuplicates(["row_pos"])
    return rows.select("row_pos", "cells", F.trim(F.col("cells").getItem("reference_designator")).alias("designator"))


def trimmed_cell(name: str):
    v = F.trim(F.col("cells").getItem(name))
    return F.when(v != "", v)


def first_per_designator(tab_rows: DataFrame) -> DataFrame:
    """The row with the smallest row_pos for every designator."""
    first = tab_rows.groupBy("designator").agg(F.min("row_pos").alias("row_pos"))
    return tab_rows.join(first, ["designator", "row_pos"], "left_semi")


def load_global_ranges(asset_rows: DataFrame) -> DataFrame:
    """Global-range sheet read by position into seven typed columns."""
    rows = asset_rows.where(F.col("tab") == "global_ranges").dropDuplicates(["row_pos"])

    def cell(c):
        return trimmed_cell(c)

    return rows.select(
        "row_pos",
        cell("A").alias("reference_designator"),
        cell("B").try_cast("int").alias("parameter_id_r"),
        cell("C").try_cast("int").alias("parameter_id_t"),
        cell("D").try_cast("double").alias("global_range_min"),
        cell("E").try_cast("double").alias("global_range_max"),
        cell("F").try_cast("int").alias("data_level"),
        cell("G").alias("units"))


def route_inventory(asset_rows: DataFrame) -> DataFrame:
    """Routes iris, rawdata and m2m of every routed instrument, in one scan."""
    rows = first_per_designator(asset_tab(asset_rows, "routing"))
    enabled = F.coalesce(F.col("cells").getItem("iris_enabled") == "TRUE", F.lit(False))
    botpt = F.col("designator").contains("BOTPT")
    rds = F.coalesce(F.trim(F.col("cells").getItem("rds_link")) != "", F.lit(False))
    routes = F.array_compact(F.array(
        F.when(enabled & ~botpt, F.lit("iris")),
        F.when(rds, F.lit("rawdata")),
        F.when(botpt | ~enabled, F.lit("m2m"))))
    return rows.select(F.col("designator").alias("reference_designator"), F.explode(routes).alias("route"))


def flatten_request_responses(request_log: DataFrame) -> DataFrame:
    """Request answers as columns; error answers keep status code and reason."""
    req = request_log.where(F.col("kind") == "request")
    js = F.col("response_json")
    ok = F.get_json_object(js, "$.allURLs").isNotNull()
    download = F.get_json_object(js, "$.allURLs[1]")
    return req.select(
        "log_id", "stream_id",
        F.when(ok, F.get_json_object(js, "$.requestUUID")).alias("request_id"),
        F.when(ok, F.get_json_object(js, "$.allURLs[0]")).alias("catalog_url"),
        F.when(ok, download).alias("download_url"),
        F.when(ok, F.concat(download, F.lit("/status.txt"))).alias("status_url"),
        F.when(ok, F.get_json_object(js, "$.sizeCalculation").try_cast("long")).alias("size_bytes"),
        F.when(ok, F.get_json_object(js, "$.timeCalculation").try_cast("long")).alias("time_seconds"),
        F.when(ok, utc_text_to_timestamp(F.get_json_object(js, "$.request_dt"))).alias("request_dt"),
        F.when(~ok, F.get_json_object(js, "$.status_code").try_cast("int")).alias("status_code"),
        F.when(~ok, F.get_json_object(js, "$.reason")).alias("reason"))
