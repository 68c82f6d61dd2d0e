"""Large CSV log files with multi-line fields, read in blocks by many tasks.

A quoted field may hold line ends, so a block of a file does not tell by itself
whether it starts inside such a field.  The files are read twice:

1. Each block is reduced to the few lines that open or close a field across a
   line end.  Folding them for both possible starts tells how a block ends for
   either, and the blocks of a file in a row tell how each one really starts.
2. Lines that go on with a record of an earlier block move to that block, so
   every record lies in one, and its lines are joined again.  The text crosses
   the network once.

Records, fields and headers follow the rules of ``millistat.sources.csv_text``,
with two differences: the header stands on one line, and a field whose quote
mark is never closed runs to the end of its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millistat.session import materialize
from millistat.sources.csv_text import LOG_FIELDS, split_fields, unquote

QUOTED = r'(?:[^"]++|"")*+'
# Fields of one line that end on it, each with its comma, and then a quoted field that does not.
OPENS = rf'(?:(?:"{QUOTED}"[^,]*+|[^",][^,]*+|),)*+"{QUOTED}\z'
# For a line that starts inside a quoted field: the field goes on, or it ends and a later one stays open.
STAYS_OPEN = rf'\A{QUOTED}(?:\z|"[^,]*+,{OPENS})'

#: Start of a record that began before the block.
EARLIER = -1


def _numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(path, block, pos, line, opens, stays)``; ``pos`` orders the lines of a block."""
    return spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"),
    ).withColumns({"opens": F.col("line").rlike(rf"\A{OPENS}"), "stays": F.col("line").rlike(STAYS_OPEN)})


def _open_record(switches: Column, start: int | None) -> Column:
    """The line that began the record still open after all ``switches``; null if none is open."""
    return F.aggregate(switches, F.lit(start).cast("long"), lambda record, line: F.when(
        record.isNull(), F.when(line["opens"], line["pos"])).when(line["stays"], record))


def _block_starts(lines: DataFrame) -> DataFrame:
    """``(path, block, home, until, header, header_pos)`` per block, the last two of its file.

    Its lines up to ``until`` (all, if null) go on with a record that began in the
    block ``home``; ``home`` is null if no record is open at its start.
    """
    switches = F.when(F.col("opens") | ~F.col("stays"), F.struct("pos", "opens", "stays"))
    filled = F.when(~F.col("line").rlike("\\A\ufeff?\r?\\z"), F.struct("pos", "line"))
    blocks = lines.groupBy("path", "block").agg(
        F.sort_array(F.collect_list(switches)).alias("switches"), F.min(filled).alias("first"),
        F.min(F.when(~F.col("stays"), F.col("pos"))).alias("until"),
    ).select("path", "first", F.struct(
        "block", "until", _open_record(F.col("switches"), None).alias("closed"), _open_record(F.col("switches"), EARLIER).alias("open")).alias("end"))

    def follow(starts: Column, end: Column) -> Column:
        home = F.element_at(starts, -1)["next"]
        begun = F.when(home.isNull(), end["closed"]).otherwise(end["open"])
        after = F.when(begun == EARLIER, home).when(begun.isNotNull(), end["block"])
        return F.concat(starts, F.array(F.struct(end["block"].alias("block"), end["until"].alias("until"), home.alias("home"), after.alias("next"))))

    none = F.array(F.struct(*(F.lit(None).cast("long").alias(c) for c in ("block", "until", "home", "next"))))
    files = blocks.groupBy("path").agg(
        F.sort_array(F.collect_list("end")).alias("ends"), F.min_by("first", F.when(F.col("first").isNotNull(), F.col("end.block"))).alias("header"))
    return files.select("path", "header", F.inline(F.aggregate("ends", none, follow))).where("block is not null").select(
        "path", "block", "home", "until", F.col("header.line").alias("header"), F.col("header.pos").alias("header_pos"))


def read_large_log_files(spark: SparkSession, paths: str | Sequence[str], fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """``(path, *fields)`` per record of CSV files whose quoted fields may span lines; no file is read by one task alone.

    Each file is bound by its own header.  A field missing from it, or from a
    short record, is null.  Blocks are as large as
    ``spark.sql.files.maxPartitionBytes``.
    """
    lines = _numbered_lines(spark, [paths] if isinstance(paths, str) else list(paths))
    starts = materialize(_block_starts(lines))
    so_far = Window.partitionBy("header_pos", "home").orderBy("block", "pos")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # Whether a field is open before a line: the last line that leaves the same state whatever came before
    # it decides, turned over by each line since then that turns the state over.
    turns = F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("int")).over(before), F.lit(0))
    fixed = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns")), ignorenulls=True).over(before)
    was_open = F.coalesce(F.col("fixed.opens"), F.lit(False)).cast("int")
    inside = (was_open + F.col("turns") - F.coalesce("fixed.turns", F.lit(0))) % 2 == 1
    begun = F.last(F.when(~F.col("inside"), F.col("pos")), ignorenulls=True).over(so_far)
    records = (
        lines.join(F.broadcast(starts.drop("header")), ["path", "block"])
        .withColumn("home", F.when(F.col("until").isNull() | (F.col("pos") <= F.col("until")), F.col("home")))
        .select("header_pos", F.coalesce("home", "block").alias("home"), "block", "pos", "line", "opens", "stays")
        .withColumn("turns", turns).withColumn("fixed", fixed).withColumn("inside", inside)
        .withColumn("begun", begun).where("begun != header_pos")
        .groupBy("header_pos", "home", "begun").agg(F.sort_array(F.collect_list(F.struct("block", "pos", "line"))).alias("lines"))
        .select("header_pos", F.regexp_replace(F.array_join("lines.line", "\n"), "\r\\z", "").alias("text"))
        .where("text != ''").join(F.broadcast(starts.select("header_pos", "path", "header").distinct()), "header_pos")
    )
    names = F.transform(split_fields(F.regexp_replace("header", "\\A\ufeff|\r\\z", "")), lambda h: F.trim(unquote(h)))
    bound = records.select("path", split_fields(F.col("text")).alias("values"), names.alias("names"))
    place = {name: F.array_position("names", name) for name in fields}
    return bound.select("path", *(
        F.when(at > 0, unquote(F.get("values", (at - 1).cast("int")))).alias(name) for name, at in place.items()))
