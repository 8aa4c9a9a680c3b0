"""Column expressions that read the nested text fields of the raw exports.

Nested resources arrive as Python-repr text with single quotes, for example
``{'reference': 'Patient/p1'}`` or ``{'value': 1.2, 'unit': 'mg/dL'}``. Parsing them with
``from_json`` breaks on ``None``/``True``, so each needed field is pulled out with a
regular expression. Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns inside the nested text.
QUANTITY_VALUE = r"'value':\s*([+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?)"
SYSTEM_TEXT = r"'system':\s*'([^']+)'"
CODE_TOKEN = r"'code':\s*'?([a-zA-Z0-9.]+)"
DISPLAY_TEXT = r"'display':\s*'([^']+)'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract_or_null(c: Column, pattern: str, group: int = 1) -> Column:
    """regexp_extract gives '' when nothing matches; turn that into NULL."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def reference_id(c: Column | str) -> Column:
    """Id from a reference such as ``{'reference': 'Patient/p1'}``.

    Deletes every single quote and closing brace, splits on '/' and takes the second
    piece: no '/' gives '', NULL stays NULL, and a key written after the reference stays
    in the id. This is the rule the curated tables are keyed by.
    """
    c = _col(c)
    # Quotes and braces are never '/', so deleting them from the second piece alone gives
    # the same id as deleting them first; substring_index avoids building a split array.
    piece = F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    cleaned = F.replace(F.replace(piece, F.lit("'"), F.lit("")), F.lit("}"), F.lit(""))
    return F.when(F.instr(c, "/") == 0, F.lit("")).otherwise(cleaned)


def quoted_after(c: Column | str, key: str) -> Column:
    """First single-quoted text after ``'key':``, NULL when the key is absent."""
    return _extract_or_null(_col(c), rf"'{key}':\s*'([^']+)'")


# A zone offset written right after the seconds (or their fraction): Z, +hh:mm, -hhmm, +hh.
_OFFSET = r"(?<=:\d\d|:\d\d\.\d{1,9})\s*(Z|([+-])(\d\d)(?::?(\d\d))?)\s*$"


def parse_time(c: Column | str) -> Column:
    """Read a time text as a zone-free timestamp in UTC wall time.

    A trailing offset (``Z``, ``+00:00``, ``-05:00``, ``-0500`` or ``-05``) is applied, so
    ``2150-03-01T10:00:00-05:00`` gives ``2150-03-01 15:00:00``; text without an offset is
    taken as written and fractional seconds are kept. Invalid text gives NULL, and so does a year or month alone. The result
    does not depend on the session time zone.

    The plain 19-character form is cast directly; only other texts pay for the offset
    regular expression. Apply it to a column, not to a nested expression, so the whole
    projection stays inside generated code.
    """
    c = _col(c)
    local = F.when(F.length(c) >= 10, F.regexp_replace(c, _OFFSET, "").try_cast("timestamp_ntz"))
    sign = F.when(F.regexp_extract(c, _OFFSET, 2) == "-", -1).otherwise(1)
    minutes = (
        F.regexp_extract(c, _OFFSET, 3).try_cast("int") * 60
        + F.coalesce(F.regexp_extract(c, _OFFSET, 4).try_cast("int"), F.lit(0))
    )
    shift = F.coalesce(sign * minutes, F.lit(0))
    # Local time minus its offset is UTC: 10:00-05:00 is 15:00 UTC. Interval arithmetic
    # on timestamp_ntz is zone-free, unlike timestamp_add/timestamp_diff, which follow
    # the session zone across daylight-saving changes.
    parsed = local - F.make_dt_interval(F.lit(0), F.lit(0), shift, F.lit(0))
    return F.when(F.length(c) == 19, c.try_cast("timestamp_ntz")).otherwise(parsed)


def quantity_value(c: Column | str) -> Column:
    """Number after ``'value':`` as a double; sign and exponent accepted; units ignored."""
    return _extract_or_null(_col(c), QUANTITY_VALUE).try_cast("double")


def coding_system(c: Column | str) -> Column:
    """First coding system URI in a coding list."""
    return _extract_or_null(_col(c), SYSTEM_TEXT)


def coding_code(c: Column | str) -> Column:
    """First code token (letters, digits, dots) after ``'code':``, quoted or not."""
    return _extract_or_null(_col(c), CODE_TOKEN)


def display_text(c: Column | str) -> Column:
    """First single-quoted text after ``'display':``."""
    return _extract_or_null(_col(c), DISPLAY_TEXT)


def contains_any(c: Column | str, codes) -> Column:
    """True when the text contains any listed code as a substring; NULL text gives NULL."""
    c = _col(c)
    cond = None
    for code in codes:
        hit = c.contains(code)
        cond = hit if cond is None else (cond | hit)
    if cond is None:
        raise ValueError("at least one code is required")
    return cond


def starts_with_any(c: Column | str, prefixes) -> Column:
    c = _col(c)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def interval_lit(delta) -> Column:
    """A day-time interval literal from a ``datetime.timedelta`` (microsecond exact)."""
    micros = int(round(delta.total_seconds() * 1_000_000))
    return F.expr(f"INTERVAL '{micros / 1_000_000:.6f}' SECOND")


def interval_sql(delta) -> str:
    micros = int(round(delta.total_seconds() * 1_000_000))
    return f"INTERVAL '{micros / 1_000_000:.6f}' SECOND"


def micros_between(start, end) -> Column:
    """(end - start) in microseconds as a bigint, independent of the session time zone."""
    return ((_col(end) - _col(start)).cast("decimal(38,6)") * F.lit(1_000_000)).cast("bigint")


def hour_floor(c: Column | str) -> Column:
    """A timestamp_ntz truncated to its hour, independent of the session time zone."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
