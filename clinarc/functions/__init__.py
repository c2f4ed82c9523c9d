"""Column helpers shared by the operators (all JVM-side built-in expressions)."""

from clinarc.functions.columns import (
    blank_to_null,
    ccda_ts,
    csv_ts,
    date_iso10,
    date_yyyymmdd,
    hl7_ts,
    hl7_ts14,
    hour_boundaries,
    md5_hex,
    minute_boundaries,
    month_start,
    unknown_if_blank,
)

__all__ = [
    "blank_to_null",
    "ccda_ts",
    "csv_ts",
    "date_iso10",
    "date_yyyymmdd",
    "hl7_ts",
    "hl7_ts14",
    "hour_boundaries",
    "md5_hex",
    "minute_boundaries",
    "month_start",
    "unknown_if_blank",
]
