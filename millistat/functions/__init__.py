"""Column expressions shared by every operator."""

from millistat.functions.calendar import (
    CLOCK_FRAME_LABELS,
    MONTH_ABBREVIATIONS,
    MONTH_NAMES,
    NAMED_FRAME_LABELS,
    frame_index,
    frame_label,
    month_abbreviation,
    month_label,
    month_name,
    with_calendar,
)
from millistat.functions.grammar import PHRASE, TOKENS, extract_call
from millistat.functions.labels import (
    count_label,
    day_label,
    duration_label,
    range_label,
    span_label,
)
from millistat.functions.timeparse import parse_event_time

__all__ = [
    "CLOCK_FRAME_LABELS",
    "MONTH_ABBREVIATIONS",
    "MONTH_NAMES",
    "NAMED_FRAME_LABELS",
    "PHRASE",
    "TOKENS",
    "count_label",
    "day_label",
    "duration_label",
    "extract_call",
    "frame_index",
    "frame_label",
    "month_abbreviation",
    "month_label",
    "month_name",
    "parse_event_time",
    "range_label",
    "span_label",
    "with_calendar",
]
