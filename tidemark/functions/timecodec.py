"""Numeric observation times <-> UTC timestamps, and UTC calendar buckets.

All expressions here are independent of the session time zone: instants are
built from epoch microseconds, and calendar buckets from epoch days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds from 1900-01-01T00:00:00Z to 1970-01-01T00:00:00Z.
SECONDS_1900_TO_1970 = 2208988800

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Seconds per time unit accepted in a "<unit> since <epoch>" attribute.
UNIT_SECONDS = {
    "days": 86400.0,
    "hours": 3600.0,
    "minutes": 60.0,
    "seconds": 1.0,
    "milliseconds": 0.001,
    "microseconds": 0.000001,
}

UNITS_PATTERN = r"^\s*([A-Za-z]+)\s+since\s+(\d{1,4}-\d{1,2}-\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2}(?:\.\d+)?))?\s*(?:Z|UTC)?\s*$"


def clean_double(raw: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.nanvl(raw, F.lit(None).cast("double"))


def seconds_since_1900(raw: Column) -> Column:
    """Decode seconds since 1900-01-01 UTC to a timestamp rounded to the microsecond.

    The epoch is subtracted before scaling so that the only rounding happens
    at microsecond resolution.
    """
    shifted = clean_double(raw) - F.lit(float(SECONDS_1900_TO_1970))
    return F.timestamp_micros(F.round(shifted * F.lit(1e6)).cast("long"))


def encode_seconds_since_1900(ts: Column) -> Column:
    """Inverse of :func:`seconds_since_1900` for range bounds."""
    return F.unix_micros(ts).cast("double") / F.lit(1e6) + F.lit(float(SECONDS_1900_TO_1970))


def unit_seconds(unit: Column) -> Column:
    """Seconds per unit for a lower-cased unit name, null when unknown."""
    expr = F.lit(None).cast("double")
    for name, secs in UNIT_SECONDS.items():
        expr = F.when(unit == name, F.lit(secs)).otherwise(expr)
    return expr


def parse_units(units: Column) -> tuple[Column, Column]:
    """Split a CF ``units`` attribute into (seconds per unit, epoch seconds since 1970).

    A missing attribute means seconds since 1900-01-01. An attribute that does
    not parse gives nulls.
    """
    unit = F.lower(F.regexp_extract(units, UNITS_PATTERN, 1))
    date_text = F.regexp_extract(units, UNITS_PATTERN, 2)
    hh = F.regexp_extract(units, UNITS_PATTERN, 3)
    mm = F.regexp_extract(units, UNITS_PATTERN, 4)
    ss = F.regexp_extract(units, UNITS_PATTERN, 5)
    day = F.unix_date(F.try_to_date(date_text, "y-M-d"))
    clock = (F.when(hh == "", 0).otherwise(hh.cast("double")) * 3600
             + F.when(mm == "", 0).otherwise(mm.cast("double")) * 60
             + F.when(ss == "", 0).otherwise(ss.cast("double")))
    epoch = day.cast("double") * 86400 + clock
    scale = F.when(units.isNull(), F.lit(1.0)).otherwise(unit_seconds(unit))
    epoch = F.when(units.isNull(), F.lit(-float(SECONDS_1900_TO_1970))).otherwise(
        F.when(day.isNotNull(), epoch))
    return scale, epoch


def decode_offsets(raw: Column, scale: Column, epoch_seconds: Column) -> Column:
    """epoch + raw * unit, rounded to the nearest microsecond; NaN and null give null."""
    value = clean_double(raw) * scale + epoch_seconds
    return F.timestamp_micros(F.round(value * F.lit(1e6)).cast("long"))


def epoch_day(ts: Column) -> Column:
    """UTC day number (days since 1970-01-01) of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def hour_bucket(ts: Column) -> Column:
    """Start of the UTC hour, in Unix seconds."""
    return (F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * 3600).cast("long")


def day_bucket(ts: Column) -> Column:
    """Start of the UTC day, in Unix seconds."""
    return (F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * 86400).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(epoch_day(ts))


def month_index(ts: Column) -> Column:
    """Months since 1970-01 of the UTC calendar month."""
    d = utc_date(ts)
    return ((F.year(d) - 1970) * 12 + F.month(d) - 1).cast("int")


def month_start_date(month_idx: Column) -> Column:
    return F.make_date((F.floor(month_idx / 12) + 1970).cast("int"), (month_idx % 12 + 1).cast("int"), F.lit(1))


def month_last_day_epoch(month_idx: Column) -> Column:
    """Unix seconds of 00:00 UTC on the last day of the month."""
    return (F.unix_date(F.last_day(month_start_date(month_idx))).cast("long") * 86400)


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` of the UTC month, used as a partition value."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def utc_text_to_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text (optional fraction, optional trailing Z) as UTC."""
    cleaned = F.regexp_replace(F.trim(text), r"(Z|z|\+00:00)$", "")
    cleaned = F.regexp_replace(cleaned, " ", "T")
    return F.coalesce(
        F.try_to_timestamp(F.concat(cleaned, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ")),
        F.try_to_timestamp(F.concat(cleaned, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]Z")),
        F.try_to_timestamp(F.concat(cleaned, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
    )


def compact_stamp_to_timestamp(stamp: Column) -> Column:
    """Parse ``yyyyMMddTHHmmss`` with an optional 1-6 digit fraction as UTC."""
    base = F.try_to_timestamp(F.concat(F.substring(stamp, 1, 15), F.lit("+0000")),
                              F.lit("yyyyMMdd'T'HHmmssZ"))
    frac = F.regexp_extract(stamp, r"^\d{8}T\d{6}\.(\d{1,6})$", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").cast("long"))
    ok = stamp.rlike(r"^\d{8}T\d{6}(\.\d{1,6})?$")
    return F.when(ok, F.timestamp_micros(F.unix_micros(base) + micros))


def iso_micro_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS`` of the UTC instant."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(MICROS_PER_SECOND))
    frac = micros - secs * MICROS_PER_SECOND
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = secs - F.floor(secs / 86400) * 86400
    return F.format_string("%sT%02d:%02d:%02d.%06d", F.date_format(day, "yyyy-MM-dd"),
                           (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"),
                           (sod % 60).cast("int"), frac)
