"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def calls_df(spark, rows):
    """A calls table from ``(event_ts text, api_type, millis)`` tuples."""
    data = [(i, dt.datetime.fromisoformat(t), a, m) for i, (t, a, m) in enumerate(rows)]
    return spark.createDataFrame(data, "call_id bigint, event_ts timestamp_ntz, api_type string, millis bigint")


def lines_df(spark, rows):
    """Raw log lines from ``(EventDate, EventComments)`` tuples."""
    data = [(i, d, c) for i, (d, c) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, EventDate string, EventComments string")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_rows(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def same_as_sql(df, con, sql):
    """Assert a DataFrame holds the same rows (as a multiset) as a DuckDB statement."""
    cols = df.columns
    got = as_rows([r.asDict() for r in df.collect()], cols)
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    want = as_rows([dict(zip(names, r)) for r in cur.fetchall()], cols)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    assert got == want


def plan_of(df) -> list[str]:
    """The lines of the physical plan, each operator above its inputs."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def shuffles(lines) -> int:
    return sum("Exchange hashpartitioning" in line for line in lines)
