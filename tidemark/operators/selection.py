"""Reading slices of the stored archive: variables, time ranges and dimension ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["stream_id", "file_name", "row_idx", "time"]


def known_variables(rows: DataFrame, names: list[str]) -> list[str]:
    """The requested names that occur as a scalar variable in any stream, in request order.

    Resolved with one distributed aggregate over the key sets (not the rows'
    values); only the short list of matching names reaches the driver.
    """
    return names_in(rows.select(F.array_sort(F.map_keys("scalars"))).distinct(), names)


def names_in(keysets: DataFrame, names: list[str]) -> list[str]:
    """The requested names that occur in a table's single column of name lists, in request order."""
    present = (keysets.select(F.explode(keysets.columns[0]).alias("v"))
               .where(F.col("v").isin(*names)).distinct().collect())
    found = {r["v"] for r in present}
    out = []
    for n in names:
        if n in found and n not in out:
            out.append(n)
    return out


def select_variables(rows: DataFrame, names: list[str], known: list[str] | None = None) -> DataFrame:
    """Key columns plus one column per known variable, in the requested order.

    Names match exactly; unknown names are ignored. Values are the stored
    (cleaned) scalars: missing, NaN and fill values are null. ``known`` gives the known names
    where the caller has them without a pass over the rows.
    """
    known = known_variables(rows, names) if known is None else known
    cols = [F.try_element_at(F.col("scalars"), F.lit(n)).alias(n) for n in known]
    return rows.select(*KEY_COLUMNS, *cols)


def select_time_range(rows: DataFrame, lo=None, hi=None, dimension: str = "time") -> DataFrame:
    """Rows with lo <= time <= hi; an omitted bound is unbounded.

    The filter is on the stored ``time`` column, so Parquet row-group
    statistics and the month partitions prune the scan.
    """
    if dimension != "time":
        raise ValueError(f"unknown dimension: {dimension}")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("time") >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        cond = cond & (F.col("time") <= F.lit(hi).cast("timestamp"))
    return rows.where(cond)


def month_bounds_filter(lo: str | None, hi: str | None):
    """Predicate on the ``month`` partition column matching a time range (yyyy-MM text)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("month") >= F.lit(lo[:7]))
    if hi is not None:
        cond = cond & (F.col("month") <= F.lit(hi[:7]))
    return cond


def select_dimension_range(entries: DataFrame, lo: float, hi: float) -> DataFrame:
    """Keep array positions whose label lies in [lo, hi].

    ``entries`` has one row per (row, variable) with ``labels`` and ``values``
    arrays; positions past the shorter array are dropped.
    """
    n = F.least(F.size("labels"), F.size("values"))
    idx = F.filter(F.sequence(F.lit(0), n - 1),
                   lambda i: (F.get(F.col("labels"), i) >= F.lit(lo)) & (F.get(F.col("labels"), i) <= F.lit(hi)))
    idx = F.when(n > 0, idx).otherwise(F.array().cast("array<int>"))
    return entries.select("stream_id", "file_name", "row_idx", "variable",
                          F.transform(idx, lambda i: F.get(F.col("labels"), i)).alias("labels"),
                          F.transform(idx, lambda i: F.get(F.col("values"), i)).alias("values"))
