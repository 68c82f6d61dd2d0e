import csv
import io
import os
import random

import pytest

from millistat.sources.csv_blocks import read_large_log_files

from helpers import plan_of, shuffles

BLOCK_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def small_blocks(spark):
    before = spark.conf.get(BLOCK_CONF)
    spark.conf.set(BLOCK_CONF, "3000b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set(BLOCK_CONF, before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def expected(text):
    rows = [r for r in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")) if r]
    header = [h.strip() for h in rows[0]]
    places = [header.index(c) if c in header else None for c in ("EventDate", "EventComments")]
    return sorted((tuple(r[p] or None if p is not None and p < len(r) else None for p in places) for r in rows[1:]), key=str)


def made_file(seed, header, end="\n", size=400):
    """A log file made up for the test: some comments span lines, hold commas, quote marks or look like other records."""
    r = random.Random(seed)
    parts = ["API 1 time taken millis = 5", "trace, at line\n", '"', '",', "\n2024-01-01,fake\n", '","', "x" * 50, " ", "\n\n", "é"]
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(header)
    for i in range(size):
        comment = "".join(r.choices(parts, k=r.randint(0, 6))) if i % 3 else f"API {i} time taken millis = {i}"
        row = {"EventDate": f"2024-01-01 00:{i // 60:02}:{i % 60:02}", "EventComments": comment, "host": f"node {i}"}
        writer.writerow([row[h.strip()] for h in header])
    return out.getvalue()


def test_blocks_match_python_csv(spark, scratch, small_blocks):
    files = {
        "a.csv": made_file(1, ["EventDate", "EventComments"]),
        "b.csv": "\ufeff" + made_file(2, [" EventComments ", "host", "EventDate"], "\r\n").rstrip("\r\n"),
        "c.csv": 'EventDate,EventComments\n2024-01-01,"' + "long line\n" * 3000 + '"\n2024-01-02,size 5" disk\n',
        "d.csv": "EventDate,EventComments\n",
        "e.csv": "\n\nEventDate\n2024-01-03\n\n",
        "f.csv": "",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 20
    got = {}
    for row in read_large_log_files(spark, scratch).collect():
        got.setdefault(os.path.basename(row.path), []).append((row.EventDate, row.EventComments))
    assert sorted(got) == ["a.csv", "b.csv", "c.csv", "e.csv"]
    for name, rows in got.items():
        assert sorted(rows, key=str) == expected(files[name]), name


def test_shipped_files(spark, odd, scratch, small_blocks):
    want = []
    for row in spark.read.parquet(f"{odd}/raw_csv_files.parquet").dropDuplicates(["file_id"]).collect():
        if row.csv_text:
            with open(os.path.join(scratch, f"{row.file_id}.csv"), "w", newline="", encoding="utf-8") as f:
                f.write(row.csv_text)
            want += expected(row.csv_text)
    got = [(r.EventDate, r.EventComments) for r in read_large_log_files(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_unclosed_field_runs_to_the_end(spark, scratch, small_blocks):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write('EventDate,EventComments\n2024-01-01,one\n2024-01-02,"two\n' + "2024-01-03,three\n" * 400)
    got = sorted(len(r.EventComments or "") for r in read_large_log_files(spark, scratch).collect())
    assert len(got) == 2 and got[0] == 3


def test_text_is_shuffled_once(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as f:
        f.write(made_file(3, ["EventDate", "EventComments"]))
    plan = plan_of(read_large_log_files(spark, scratch))
    text = next(i for i, line in enumerate(plan) if "Scan text" in line or "FileScan text" in line)
    branch = [line for line in plan[:text] if "header_pos" in line]
    assert sum("FileScan text" in line for line in plan) == 1 and shuffles(branch) == 1
