"""Message grammars: find the API key and the duration in a log comment.

Two grammars are supported, and neither accepts a superset of the other.

``phrase``
    One case-insensitive, unanchored search for ``API``, white space, digits,
    white space, ``time taken millis``, optional white space, ``=``, optional
    white space and ASCII digits.  The first match gives both the key (its
    ``API...digits`` text verbatim) and the duration.  White space includes
    Unicode white space such as the no-break space; the spaces inside
    ``time taken millis`` are single.

``tokens``
    Two independent case-sensitive searches: the first ``API`` followed by
    exactly one ordinary space and digits gives the key, and the first
    ``millis = `` (single spaces) followed by ASCII digits gives the duration,
    in either order.

Keys are never normalised: ``api 3``, ``API  3`` and ``API 03`` stay distinct.
The duration is cast with ``try_cast`` so a number too large for ``BIGINT``
becomes null and the line is dropped rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASE = "phrase"
TOKENS = "tokens"

# (?i) ignores case, (?U) makes \s and \d Unicode-aware like Python's re.
PHRASE_PATTERN = r"(?iU)(API\s+\d+)\s+time taken millis\s*=\s*([0-9]+)"
TOKENS_KEY_PATTERN = r"(?U)(API \d+)"
TOKENS_MILLIS_PATTERN = r"millis = ([0-9]+)"


def _key_or_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def extract_call(comment: Column | str, grammar: str = PHRASE) -> tuple[Column, Column]:
    """Return ``(api_type, millis)`` columns for ``comment`` under ``grammar``.

    Either column is null when the comment holds no call.
    """
    c = F.col(comment) if isinstance(comment, str) else comment
    if grammar == PHRASE:
        key = F.regexp_extract(c, PHRASE_PATTERN, 1)
        digits = F.regexp_extract(c, PHRASE_PATTERN, 2)
    elif grammar == TOKENS:
        key = F.regexp_extract(c, TOKENS_KEY_PATTERN, 1)
        digits = F.regexp_extract(c, TOKENS_MILLIS_PATTERN, 1)
    else:
        raise ValueError(f"unknown grammar {grammar!r}; expected {PHRASE!r} or {TOKENS!r}")
    return _key_or_null(key), _key_or_null(digits).try_cast("bigint")


def extract_call_by_name(comment: Column | str, grammar: Column) -> tuple[Column, Column]:
    """Like :func:`extract_call`, with the grammar chosen per row by a column."""
    pk, pm = extract_call(comment, PHRASE)
    tk, tm = extract_call(comment, TOKENS)
    return (
        F.when(grammar == PHRASE, pk).when(grammar == TOKENS, tk),
        F.when(grammar == PHRASE, pm).when(grammar == TOKENS, tm),
    )
