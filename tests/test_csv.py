import csv
import io
import os

import pytest
from millistat.sources.csv_files import read_log_files, render_log_lines, write_log_csv
from millistat.sources.tables import read_table

from helpers import calls_df

SAMPLE = (
    "EventDate,EventComments\n"
    "2026-03-03 13:14:10,API 1 time taken millis = 3520\n"
    "2026-03-03 13:14:52,API 2 time taken millis = 2100\n"
    "2026-03-03 14:09:00,API 3 time taken millis = 59000\n"
)

# The same three records in the header and quoting shapes shippers produce.
VARIANTS = [
    SAMPLE,
    SAMPLE.replace("EventDate,EventComments", " EventDate , EventComments "),
    "EventComments,EventDate\r\n" + "".join(
        f"{c},{dd}\r\n" for dd, c in (ln.split(",", 1) for ln in SAMPLE.splitlines()[1:])),
    "host,EventDate,EventComments\n" + "".join(f"node-1,{ln}\n" for ln in SAMPLE.splitlines()[1:]),
    "﻿" + SAMPLE.rstrip("\n"),
]


def _python_records(text):
    """Expected records, read with Python's csv module: header bound by trimmed name."""
    rows = [r for r in csv.reader(io.StringIO(text.lstrip("﻿"), newline="")) if r]
    header = [h.strip() for h in rows[0]]
    out = []
    for i, r in enumerate(rows[1:], start=1):
        rec = {}
        for name in ("EventDate", "EventComments"):
            j = header.index(name) if name in header else None
            v = r[j] if j is not None and j < len(r) else None
            rec[name] = v if v != "" else None
        out.append((i, rec["EventDate"], rec["EventComments"]))
    return out


def test_multiline_files(spark, scratch):
    path = os.path.join(scratch, "multi.csv")
    with open(path, "w") as f:
        f.write('EventComments,EventDate\n"API 1 time taken millis = 5\ntrace line",2024-01-01 00:00:00\n')
    lines = read_log_files(spark, path, whole_files=True)
    assert [tuple(r) for r in lines.collect()] == [("2024-01-01 00:00:00", "API 1 time taken millis = 5\ntrace line")]


def test_files_with_different_column_orders(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("EventDate,EventComments\n2024-01-01 00:00:00,one\n")
    with open(os.path.join(scratch, "b.csv"), "w") as f:
        f.write("EventComments,EventDate\ntwo,2024-01-02 00:00:00\nthree,2024-01-03 00:00:00\n")
    got = read_log_files(spark, scratch, whole_files=True).collect()
    assert sorted(map(tuple, got)) == [
        ("2024-01-01 00:00:00", "one"), ("2024-01-02 00:00:00", "two"), ("2024-01-03 00:00:00", "three")]
    with pytest.raises(Exception, match="header"):
        read_log_files(spark, scratch).collect()


def test_written_text_keeps_spaces_and_wall_clock(spark, scratch):
    path = os.path.join(scratch, "log")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 does not exist there on this day
    try:
        write_log_csv(render_log_lines(calls_df(spark, [("2024-03-10 02:30:00", " API 1", 5)])), path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "2024-03-10 02:30:00, API 1 time taken millis = 5\n" in text
