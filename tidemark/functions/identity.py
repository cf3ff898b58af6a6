"""Stream keys, designators and instrument classes as column expressions.

A stream key is ``site-node-port-sensor-method-stream``; the first four parts
form the instrument's reference designator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instrument class codes searched in the sensor part of a designator, in
# priority order (an earlier code wins when two match at the same position).
GROUP_CODES = (
    "MOP", "HYDGN0", "VEL3D", "ADCP", "FLOBN", "ZPLS", "BOTPT", "HYDBB", "OBSBB", "METBK",
    "CTD", "TMPSF", "CAMHD", "CAM", "FDCHP", "DO", "ENG", "FL", "HPIES", "THSPH",
    "RASFL", "TRHPH", "HYDLF", "MASSP", "NUTNR", "OSMOI", "PPSDN", "PCO2A", "PCO2W", "PARAD",
    "PRESF", "PHSEN", "OBSSP", "VELPT", "SPKIR", "OPTAA", "WAVSS", "PREST", "COVIS", "AOA",
    "SCT", "SCP", "D1000",
)


def key_part(key: Column, n: int) -> Column:
    """The n-th (1-based) hyphen-separated part; null when absent."""
    parts = F.split(key, "-")
    return F.get(parts, n - 1)


def instrument_id(stream_id: Column) -> Column:
    """Reference designator: the stream key up to its fourth hyphen-separated part."""
    return F.substring_index(stream_id, "-", 4)


def stream_key(stream_id: Column) -> Column:
    """``method-stream``: everything after the designator and its hyphen."""
    parts = F.split(stream_id, "-")
    return F.array_join(F.slice(parts, 5, F.greatest(F.size(parts) - 4, F.lit(1))), "-")


def identity_columns(stream_id: Column) -> dict[str, Column]:
    """Site, node, sensor, instrument, method, stream and method-stream of a key."""
    return {
        "site": key_part(stream_id, 1),
        "node": key_part(stream_id, 2),
        "sensor": F.concat_ws("-", key_part(stream_id, 3), key_part(stream_id, 4)),
        "instrument_id": instrument_id(stream_id),
        "method": key_part(stream_id, 5),
        "stream": key_part(stream_id, 6),
        "stream_key": stream_key(stream_id),
    }


def group_code(sensor_part: Column, codes: tuple[str, ...] = GROUP_CODES) -> Column:
    """Leftmost-matching class code in the sensor part; ties go to the earlier code.

    Java regex alternation tries the alternatives in order at each position and
    the scan moves left to right, which is exactly this rule.
    """
    pattern = "|".join(codes)
    return F.nullif(F.regexp_extract(sensor_part, f"({pattern})", 1), F.lit(""))


def tracked_stream_id(instrument: Column, method: Column, stream: Column) -> Column:
    """Key of a harvest configuration: trimmed instrument, method and stream name."""
    return F.concat_ws("-", F.trim(instrument), method, stream)
