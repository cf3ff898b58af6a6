"""Metadata jobs: inventories, parameters, curated assets and catalogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.identity import group_code, identity_columns, key_part
from tidemark.operators import attributes as AT
from tidemark.operators import catalog as C
from tidemark.operators.granules import file_landings
from tidemark.operators.publication import publish_outputs
from tidemark.operators.storage import export_json, write_metadata_table
from tidemark.session import cut_lineage, fresh_location
from tidemark.sources import inventory as INV
from tidemark.sources.tables import read_table

# Text stamped on dataset attributes of every loaded file.
DATASET_STAMPS = {
    "comment": "Some metadata was modified for CF-1.6 compliance.",
    "Notes": "Copy of the archived sensor data.",
    "Owner": "Archive Team",
}
# Caller overrides applied after stamping.
DATASET_OVERRIDES = {"acknowledgement": "kept", "license": "open"}
# Processing time stamped on dataset attributes.
PROCESSED_AT = dt.datetime(2024, 9, 20, 0, 0, 0)


def inventory(spark: SparkSession, root: str) -> DataFrame:
    return INV.flatten_stream_inventory(read_table(spark, root, "instrument_streams"),
                                        read_table(spark, root, "stream_definitions"))


def parameters(spark: SparkSession, root: str) -> DataFrame:
    return C.distinct_parameters(INV.flatten_parameters(read_table(spark, root, "stream_definitions")))


def _stored_table(rows: DataFrame, label: str) -> DataFrame:
    """Write a metadata table (about 1,000 rows per file) and return it as stored."""
    location = fresh_location(rows.sparkSession, label)
    write_metadata_table(rows, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def flatten_stream_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per instrument stream of the latest inventory, with its definition."""
    return _stored_table(inventory(spark, root), "streams")


def flatten_parameters(spark: SparkSession, root: str) -> DataFrame:
    """One row per parameter element of every stream definition."""
    return INV.flatten_parameters(read_table(spark, root, "stream_definitions"))


def flatten_deployments(spark: SparkSession, root: str) -> DataFrame:
    """One row per instrument deployment from its first event."""
    from tidemark.sources.deployments import flatten_deployments as flatten
    return flatten(read_table(spark, root, "deployment_events"))


def load_asset_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store one table per allowed tab of the curated asset sheet, one row per cell."""
    sheet, location = read_table(spark, root, "asset_rows"), fresh_location(spark, "assets")
    INV.write_asset_tables(sheet, location)
    expected = INV.load_asset_tables(sheet)
    return spark.read.schema(expected.schema).parquet(location).select(expected.columns)


def load_global_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The global-range sheet as seven typed columns."""
    return INV.load_global_ranges(read_table(spark, root, "asset_rows"))


def route_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Download inventories each instrument belongs to."""
    return INV.route_inventory(read_table(spark, root, "asset_rows"))


def distinct_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per parameter id across all stream definitions."""
    return _stored_table(parameters(spark, root), "parameters")


def stream_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Each inventory stream's parameter ids resolved to parameter rows."""
    return C.stream_parameters(inventory(spark, root), parameters(spark, root))


def streams_for_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Inventory streams of the curated instruments."""
    streams = C.streams_for_instruments(inventory(spark, root), read_table(spark, root, "asset_rows"))
    return streams.select("stream_id", "reference_designator", "method", "stream", "stream_type")


def asset_prefix_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Site, infrastructure and instrument asset rows of each inventory stream."""
    return C.asset_prefix_lookup(inventory(spark, root), read_table(spark, root, "asset_rows"))


def stream_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One catalog record per curated stream."""
    return C.stream_catalog(inventory(spark, root), parameters(spark, root), read_table(spark, root, "asset_rows"))


def stored_variables(spark: SparkSession, root: str) -> DataFrame:
    """Variables (with attributes) of each stored stream's last accepted file."""
    from tidemark.plans.loading import load_archive
    build = load_archive(spark, root)
    last = build.files.groupBy("stream_id").agg(F.max("file_seq").alias("file_seq"))
    last_files = build.files.join(last, ["stream_id", "file_seq"]).select("stream_id", "file_name")
    rows = AT.first_variable_rows(read_table(spark, root, "granule_attrs"))
    return rows.join(last_files, ["stream_id", "file_name"]).select("stream_id", "var_name", "attrs")


def reconcile_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Each stored variable described from its attributes, overridden by the catalog parameter."""
    params = parameters(spark, root)
    sp = C.stream_parameters(inventory(spark, root), params)
    return C.reconcile_parameters(stored_variables(spark, root), sp, params)


def instrument_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Metadata build: one entry per curated instrument with its inventory streams.

    Also writes the streams and parameters tables (about 1,000 rows per
    file) and the nested catalog as JSON lines, each stream carrying its
    reconciled parameters.
    """
    streams = inventory(spark, root)
    catalog = C.instrument_catalog(streams, read_table(spark, root, "asset_rows"))
    location = fresh_location(spark, "metadata")
    write_metadata_table(streams, f"{location}/streams")
    write_metadata_table(parameters(spark, root), f"{location}/parameters")
    reconciled = reconcile_parameters(spark, root)
    per_stream = reconciled.groupBy("stream_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "pid", "parameter_name", "unit", "data_level",
                                             "data_product_type", "data_product_identifier"))).alias("parameters"))
    nested_streams = streams.join(per_stream, "stream_id", "left")
    members = catalog.select("reference_designator", F.explode("stream_ids").alias("stream_id"))
    entries = (members.join(nested_streams.drop("reference_designator"), "stream_id")
               .groupBy("reference_designator").agg(
                   F.array_sort(F.collect_list(F.struct("stream_id", "method", "stream", "stream_type",
                                                        "parameters"))).alias("streams")))
    export_json(catalog.join(entries, "reference_designator", "left"), f"{location}/catalog")
    return catalog


def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Public description of every stored stream, from its last file's dataset
    attributes; exported as one JSON document per stream."""
    from tidemark.plans.loading import load_archive
    build = load_archive(spark, root)
    attrs = read_table(spark, root, "granule_attrs")
    last = build.files.groupBy("stream_id").agg(F.max("file_seq").alias("file_seq"))
    last_files = build.files.join(last, ["stream_id", "file_seq"]).select("stream_id", "file_name")
    ds = (attrs.where(F.col("var_name").isNull()).join(last_files, ["stream_id", "file_name"])
          .groupBy("stream_id").agg(F.min_by("attrs", "attr_id").alias("attrs")))
    required = ["Owner", "Notes", "subsite", "node", "sensor", "collection_method", "stream", "title"]
    complete = F.lit(True)
    for k in required:
        complete = complete & F.map_contains_key("attrs", k)
    products = (AT.select_data_products(attrs).join(last_files, ["stream_id", "file_name"])
                .groupBy("stream_id").agg(F.array_sort(F.collect_set("var_name")).alias("_p")))
    out = (ds.where(complete).join(products, "stream_id", "left")
           .select("stream_id", *[F.col("attrs").getItem(k).alias(k.lower() if k in ("Owner", "Notes") else k)
                                  for k in ("title", "Owner", "Notes", "subsite", "node", "sensor", "collection_method",
                                            "stream")],
                   F.array_sort(F.array_union(F.array(F.lit("time")),
                                              F.coalesce("_p", F.array().cast("array<string>")))).alias("data_products")))
    export_json(out, fresh_location(spark, "dataset-catalog"), partition_by="stream_id")
    return out


def derive_stream_identity(spark: SparkSession, root: str) -> DataFrame:
    """Site, node, sensor, instrument, method, stream and method-stream of every stream key."""
    keys = read_table(spark, root, "observations").select("stream_id").distinct()
    ident = identity_columns(F.col("stream_id"))
    return keys.select("stream_id", *[ident[k].alias(k) for k in
                                      ("site", "node", "sensor", "instrument_id", "method", "stream", "stream_key")])


def classify_instrument_groups(spark: SparkSession, root: str) -> DataFrame:
    """Instrument class code of every designator of the inventory."""
    des = read_table(spark, root, "instrument_streams").select("reference_designator").distinct()
    return des.select("reference_designator", group_code(key_part(F.col("reference_designator"), 4)).alias("group_code"))


def normalize_variable_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned variable attributes of every landed file."""
    return AT.normalize_variable_attrs(read_table(spark, root, "granule_attrs"))


def normalize_dataset_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Stamped and cleaned dataset attributes of every landed file."""
    landings = file_landings(read_table(spark, root, "observations"))
    return AT.normalize_dataset_attrs(read_table(spark, root, "granule_attrs"), landings, DATASET_STAMPS,
                                      DATASET_OVERRIDES, PROCESSED_AT.strftime("%Y-%m-%dT%H:%M:%S"))


def select_data_products(spark: SparkSession, root: str) -> DataFrame:
    """Per file: time and its level 1, level 2 and daily flux product variables."""
    return AT.select_data_products(read_table(spark, root, "granule_attrs"))


def discover_stream_tables(spark: SparkSession, root: str, marker: str = ".zmetadata") -> DataFrame:
    """Stored stream folders that have a completion marker, a parsable name and
    a known instrument of the inventory.

    Only folders at the top of a bucket count; those below a prefix, such as a staging
    area, are not published. The marker must lie directly in the folder.
    """
    parts = F.split(F.col("object_key"), "/")
    complete = (read_table(spark, root, "storage_listing").where((F.size(parts) == 2) & (F.get(parts, 1) == marker))
                .select(F.get(parts, 0).alias("stream_id")).distinct())
    inst = read_table(spark, root, "instrument_streams").select("reference_designator").distinct()
    found = complete.where(F.size(F.split("stream_id", "-")) == 6).select(
        "stream_id", F.substring_index("stream_id", "-", 4).alias("reference_designator"))
    return found.join(inst, "reference_designator", "left_semi").select("stream_id", "reference_designator")


def metadata_outputs(spark: SparkSession, root: str) -> dict[str, tuple[str, DataFrame]]:
    """Every output of a metadata build with its format: inventories, parameters, ranges, assets and catalogs."""
    assets = read_table(spark, root, "asset_rows")
    streams, params, routes = cut_lineage(inventory(spark, root)), cut_lineage(parameters(spark, root)), INV.route_inventory(assets)
    outputs = {"streams": ("parquet", streams), "parameters": ("parquet", params), "global_ranges": ("parquet", INV.load_global_ranges(assets))}
    for route in ("iris", "rawdata", "m2m"):
        outputs[f"inventory_{route}"] = ("parquet", routes.where(F.col("route") == route))
    sheets = INV.asset_sheets(assets)
    for row in sheets.select("table_name").distinct().orderBy("table_name").collect():  # at most one per allowed tab
        outputs[f"assets_{row.table_name}"] = ("parquet", sheets.where(F.col("table_name") == row.table_name))
    outputs["stream_catalog"] = ("json", C.stream_catalog(streams, params, assets))
    outputs["instrument_catalog"] = ("json", C.instrument_catalog(streams, assets))
    return outputs


def publish_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish all metadata in one step; returns the record count of every output."""
    return publish_outputs(spark, fresh_location(spark, "metadata"), metadata_outputs(spark, root))
