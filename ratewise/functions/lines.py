"""Column expressions for the feed's CSV lines.

A feed line is ``rater,rated,score``. It is accepted when it has at least three
comma-separated fields and each of the first three, stripped of surrounding
spaces (U+0020 only), is an optional sign followed by ASCII digits whose value
fits a signed 64-bit integer. Fields after the third are ignored, whatever they
hold. Everything here is a built-in expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a parsed line, in wire order.
FIELDS = ("from_member_id", "to_member_id", "rating")

# Reasons a line is rejected, tested in this order.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_SHORT = "short"
REASON_BAD_NUMBER = "bad_number"
REASONS = (REASON_NULL, REASON_EMPTY, REASON_SHORT, REASON_BAD_NUMBER)

# A line whose first three comma-separated fields are each spaces, an optional
# sign, ASCII digits, spaces.
# \A and \z anchor at the true ends of the text (``$`` would also match before
# a final line break); the match stops at the third comma, so long trailing
# fields are never scanned.
_LINE = r"\A *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+ *(?:,|\z)"


def parsed_fields(value: Column) -> list[Column]:
    """The three typed fields of a line; null where the line is not accepted.

    The pattern is matched once for all three, as it costs most of the parsing. What it
    matched holds digits, signs, spaces and commas only, so it can be cut at the commas.
    A line that does not match leaves an empty string, and ``try_cast``
    turns that, like a value outside the 64-bit range, into null.
    """
    parts = F.split(F.regexp_extract(value, _LINE, 0), ",", len(FIELDS) + 1)
    return [F.get(parts, F.lit(i)).try_cast("bigint").alias(name) for i, name in enumerate(FIELDS)]


def reject_reason(value: Column, parsed: list[Column] | None = None) -> Column:
    """Why a line is rejected, or null when it is accepted.

    ``parsed`` may name already-computed field columns to avoid parsing twice.
    """
    if parsed is None:
        parsed = parsed_fields(value)
    all_numbers = parsed[0].isNotNull() & parsed[1].isNotNull() & parsed[2].isNotNull()
    # Fewer than two commas means fewer than three fields.
    short = F.substring_index(value, ",", 2) == value
    return (F.when(value.isNull(), F.lit(REASON_NULL))
            .when(value == "", F.lit(REASON_EMPTY))
            .when(short, F.lit(REASON_SHORT))
            .when(~all_numbers, F.lit(REASON_BAD_NUMBER)))


def format_line(from_id: Column, to_id: Column, rating: Column) -> Column:
    """The wire form ``from,to,rating`` in plain decimal; the inverse of parsing."""
    return F.concat_ws(",", from_id.cast("string"), to_id.cast("string"), rating.cast("string"))


def batch_end_ms(ts: Column, interval_ms: int = 2000) -> Column:
    """End of the ``interval_ms`` interval a timestamp falls in, epoch ms.

    An instant exactly on a boundary belongs to the next interval:
    1999 -> 2000 and 2000 -> 4000 for 2-second intervals.
    """
    ms = F.unix_millis(ts)
    return ms - F.pmod(ms, F.lit(interval_ms)) + F.lit(interval_ms)
