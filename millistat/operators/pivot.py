"""Wide tables: one column per API.

A wide table's width is the number of APIs, so the API list is fetched (it is
what a pivot needs to fix its columns).  Keys that differ only in letter case would make
column references ambiguous, so such keys get their catalogue ordinal
appended to the column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.session import materialize


def column_names(keys: list[str]) -> list[str]:
    """Column names for API keys: verbatim unless two collide ignoring case."""
    seen: dict[str, int] = {}
    for k in keys:
        seen[k.lower()] = seen.get(k.lower(), 0) + 1
    return [k if seen[k.lower()] == 1 else f"{k} #{i}" for i, k in enumerate(keys)]


def to_wide(long: DataFrame, index: str, value: str) -> DataFrame:
    """Pivot ``(index, api_type, value)`` rows into one column per API.

    Rows are the observed index values; a missing cell is null.  The rows are
    computed once, for the names and the cells.
    """
    long = materialize(long.select(index, "api_type", value))
    keys = sorted(r["api_type"] for r in long.select("api_type").distinct().collect())
    wide = long.groupBy(index).pivot("api_type", keys).agg(F.first(value))
    names = column_names(keys)
    return wide.toDF(index, *names).orderBy(index)
