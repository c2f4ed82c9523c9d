"""Reusable column expressions.

All timestamps are built with ``try_make_timestamp_ntz`` from digit groups, so
parsing never depends on the session time zone and an impossible date (day 32,
hour 24) yields NULL instead of failing the task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """NULL when the value is NULL, empty or only white space; otherwise unchanged."""
    c = _c(col)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def unknown_if_blank(col: Column | str) -> Column:
    """The Silver sentinel: ``'Unknown'`` for NULL, empty or white-space-only text."""
    c = _c(col)
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("Unknown")).otherwise(c)


def is_missing(col: Column | str) -> Column:
    """Whether a value is NULL, blank text or the Silver sentinel ``'Unknown'``."""
    c = _c(col)
    return c.isNull() | (F.trim(c.cast("string")) == "") | (c.cast("string") == "Unknown")


def md5_hex(*parts: Column | str, sep: str | None = None) -> Column:
    """Lower-case hex MD5 of the parts concatenated (with ``sep`` between them)."""
    cols = [_c(p) for p in parts]
    text = cols[0] if len(cols) == 1 else (F.concat_ws(sep or "", *cols) if sep is not None else F.concat(*cols))
    return F.md5(text)


def _num(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).cast("int")


def _ts_from_digits(s: Column) -> Column:
    """yyyyMMddHHmmss digits (already validated) as a wall-clock timestamp."""
    sec = _num(s, 13, 2)
    return F.when(
        sec < 60,
        F.try_make_timestamp_ntz(
            _num(s, 1, 4), _num(s, 5, 2), _num(s, 7, 2), _num(s, 9, 2), _num(s, 11, 2), sec.cast("decimal(8,6)")
        ),
    )


def _midnight_from_digits(s: Column) -> Column:
    """yyyyMMdd digits (already validated) as midnight of that day."""
    return F.try_make_timestamp_ntz(
        _num(s, 1, 4), _num(s, 5, 2), _num(s, 7, 2), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )


def hl7_ts14(col: Column | str) -> Column:
    """A raw HL7 time starting with 14 digits, read as yyyyMMddHHmmss wall-clock time; else NULL."""
    c = _c(col)
    head = F.substring(c, 1, 14)
    return F.when(head.rlike(r"^[0-9]{14}$"), _ts_from_digits(head))


def hl7_ts(col: Column | str) -> Column:
    """HL7 time: the first 14 characters as yyyyMMddHHmmss (any offset ignored),
    or exactly 8 digits as midnight; anything else (12 digits, junk, day 32) is NULL."""
    c = _c(col)
    head = F.substring(c, 1, 14)
    return (
        F.when(head.rlike(r"^[0-9]{14}$"), _ts_from_digits(head))
        .when(c.rlike(r"^[0-9]{8}$"), _midnight_from_digits(c))
    )


_ISO_DT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _iso_to_ts(c: Column) -> Column:
    """Leading yyyy-MM-ddTHH:mm:ss of an ISO 8601 text as wall-clock time."""
    return F.when(
        _num(c, 18, 2) < 60,
        F.try_make_timestamp_ntz(
            _num(c, 1, 4), _num(c, 6, 2), _num(c, 9, 2), _num(c, 12, 2), _num(c, 15, 2),
            _num(c, 18, 2).cast("decimal(8,6)"),
        ),
    )


def csv_ts(col: Column | str) -> Column:
    """CSV extract time: text starting yyyy-MM-ddTHH:mm:ss (zone suffix dropped)
    as wall-clock time, or exactly yyyy-MM-dd as midnight; else NULL."""
    c = _c(col)
    return (
        F.when(c.rlike(_ISO_DT), _iso_to_ts(c))
        .when(
            c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
            F.try_make_timestamp_ntz(_num(c, 1, 4), _num(c, 6, 2), _num(c, 9, 2), F.lit(0), F.lit(0),
                                     F.lit(0).cast("decimal(8,6)")),
        )
    )


def ccda_ts(col: Column | str) -> Column:
    """C-CDA time: 14 digits with optional ``Z`` or ``±hhmm``, or an ISO 8601
    date-time, read as wall-clock time with the offset dropped; exactly 8 digits
    as midnight; anything else NULL."""
    c = _c(col)
    iso_full = _ISO_DT + r"(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
    return (
        F.when(c.rlike(r"^[0-9]{14}(Z|[+-][0-9]{4})?$"), _ts_from_digits(F.substring(c, 1, 14)))
        .when(c.rlike(r"^[0-9]{8}$"), _midnight_from_digits(c))
        .when(c.rlike(iso_full), _iso_to_ts(c))
    )


def date_yyyymmdd(col: Column | str) -> Column:
    """The first 8 characters as a yyyyMMdd date; NULL when they are not a valid date."""
    head = F.substring(_c(col), 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), _midnight_from_digits(head).cast("date"))


def date_iso10(col: Column | str) -> Column:
    """The first 10 characters as a yyyy-MM-dd date; NULL when invalid."""
    head = F.substring(_c(col), 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_make_timestamp_ntz(_num(head, 1, 4), _num(head, 6, 2), _num(head, 9, 2), F.lit(0), F.lit(0),
                                 F.lit(0).cast("decimal(8,6)")).cast("date"),
    )


def month_start(col: Column | str) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: whole hours between the
    two values each truncated to the hour (00:59 -> 01:01 counts 1)."""
    s, e = _c(start), _c(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    return days * 24 + (F.hour(e) - F.hour(s)).cast("long")


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, each truncated to the minute.

    Computed from calendar fields, so the result never depends on the session
    time zone (no daylight-saving gaps for wall-clock values)."""
    s, e = _c(start), _c(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    return days * 1440 + (F.hour(e) * 60 + F.minute(e) - F.hour(s) * 60 - F.minute(s)).cast("long")
