"""File-name grammar of landed granules and their catalog entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timecodec import compact_stamp_to_timestamp

STAMP = r"\d{8}T\d{6}(?:\.\d{1,6})?"

# deployment<4 digits>_<stream key>_<start stamp>-<end stamp>.nc, anchored.
DATA_FILE_PATTERN = rf"^deployment(\d{{4}})_(.+)_({STAMP})-({STAMP})\.nc$"

# deployment<4 digits>_<stream key>_aggregate_provenance.json, anchored.
PROVENANCE_PATTERN = r"^deployment(\d{4})_(.+)_aggregate_provenance\.json$"

COMPLETION_MARKER = "status.txt"


def data_file_parts(name: Column, stream_id: Column) -> dict[str, Column]:
    """Deployment and start/end stamps of a data file name of the given stream.

    ``is_data`` is true only when the whole name matches and names this stream.
    """
    matched = name.rlike(DATA_FILE_PATTERN) & (F.regexp_extract(name, DATA_FILE_PATTERN, 2) == stream_id)
    start = compact_stamp_to_timestamp(F.regexp_extract(name, DATA_FILE_PATTERN, 3))
    end = compact_stamp_to_timestamp(F.regexp_extract(name, DATA_FILE_PATTERN, 4))
    ok = F.coalesce(matched & start.isNotNull() & end.isNotNull(), F.lit(False))
    return {
        "is_data": ok,
        "deployment": F.when(ok, F.regexp_extract(name, DATA_FILE_PATTERN, 1).cast("int")),
        "start_ts": F.when(ok, start),
        "end_ts": F.when(ok, end),
    }


def provenance_parts(name: Column, stream_id: Column) -> dict[str, Column]:
    matched = F.coalesce(
        name.rlike(PROVENANCE_PATTERN) & (F.regexp_extract(name, PROVENANCE_PATTERN, 2) == stream_id),
        F.lit(False))
    return {
        "is_provenance": matched,
        "deployment": F.when(matched, F.regexp_extract(name, PROVENANCE_PATTERN, 1).cast("int")),
    }
