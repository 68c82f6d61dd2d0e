"""Event-time parsing.

Log lines carry their event time as text.  Each value is parsed on its own
(no format is inferred from other rows, so row order never matters) into a
``TIMESTAMP_NTZ`` that keeps the written wall clock:

* ISO form, after trimming outer white space: ``yyyy-MM-dd``, optionally a
  space or ``T`` and ``HH:mm``, ``HH:mm:ss`` or ``HH:mm:ss`` with 1 to 6
  fraction digits, optionally followed by ``Z``, ``+hh:mm``/``-hh:mm`` or
  `` UTC``.  The zone suffix is ignored, never applied.
* Otherwise each caller-listed Java date-time pattern is tried in turn.

The date and time must exist (``2024-02-30`` and hour 25 give null).  Nothing
here depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and optional time (group 1), then an optional zone suffix that is dropped.
ISO_EVENT_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?)"
    r"(?:Z| UTC|[+-][0-9]{2}:[0-9]{2})?$"
)

# Unicode white space (the White_Space property), trimmed from both ends.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def trim_white(col: Column) -> Column:
    """Strip outer white space of any kind (not only the ASCII space)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def parse_iso_event_time(col: Column) -> Column:
    """Parse the ISO shapes described in the module docstring, or null.

    One pattern match keeps the date and time and drops the zone suffix;
    Spark's cast then checks that the date and time exist.
    """
    wall_clock = F.regexp_extract(trim_white(col), ISO_EVENT_TIME, 1)
    return F.when(wall_clock != "", wall_clock.try_cast("timestamp_ntz"))


def parse_with_format(col: Column, fmt: str) -> Column:
    """Parse ``col`` with one Java date-time pattern into a wall-clock value.

    The text is read as if it were UTC (an explicit ``+0000`` offset is
    appended), and the instant is turned back into the same wall clock, so
    daylight-saving gaps of the session zone cannot move it.
    """
    instant = F.try_to_timestamp(
        F.concat(trim_white(col), F.lit(" +0000")), F.lit(fmt + " Z")
    )
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def parse_event_time(col: Column | str, formats: Sequence[str] = ()) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` from event-time text, or null when unparseable."""
    c = F.col(col) if isinstance(col, str) else col
    candidates = [parse_iso_event_time(c)]
    for fmt in formats:
        candidates.append(parse_with_format(c, fmt))
    return candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)
