"""Text to time, without errors.

Landing feeds carry times as text in several shapes.  These parsers accept
ISO-8601 style text and return NULL for anything else (never raise, even
under ANSI mode).  Results do not depend on the session time zone: zone-less
text is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', then 'T' or a space and 'HH:MM[:SS[.fraction]]', then an
# optional 'Z' or numeric offset; blanks around the text are ignored.
ISO_TIMESTAMP = (
    r"^\s*(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
    r"\s*(Z|[+-]\d{2}:?\d{2})?\s*$"
)

_MATCHED = "ok"

# 'YYYY-MM-DD' with anything after a 'T' or a space ignored.
ISO_DATE = r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[T ].*)?\s*$"


def parse_timestamp(text: Column) -> Column:
    """ISO text to a timestamp (an instant); NULL for other or impossible text.

    One regex pass splits a matching text into its parts; they are rebuilt as
    a canonical ISO string with an explicit zone, which Spark's own string to
    timestamp conversion then validates (month 13, hour 25 or second 60 give
    NULL).  Every use of the split parts is unconditional, so Catalyst
    evaluates the regex once per row.
    """
    parts = F.split(
        F.regexp_replace(text, ISO_TIMESTAMP, "$1|$2|$3|$4|$5|$6|$7|$8|" + _MATCHED), r"\|"
    )

    def g(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i))

    def or_zero(c: Column) -> Column:
        return F.when(c == "", F.lit("00")).otherwise(c)

    zone = F.when(g(8).isin("", "Z"), F.lit("Z")).otherwise(
        F.concat(F.substring(g(8), 1, 3), F.lit(":"), F.substring(F.regexp_replace(g(8), ":", ""), 4, 2))
    )
    # A matching text never holds the separator; anything else yields NULL here.
    matched = F.when((g(9) == _MATCHED) & (F.instr(text, "|") == 0), F.lit(""))
    iso = F.concat(
        g(1), F.lit("-"), g(2), F.lit("-"), g(3), F.lit("T"),
        or_zero(g(4)), F.lit(":"), or_zero(g(5)), F.lit(":"), or_zero(g(6)),
        F.lit("."), F.substring(F.concat(g(7), F.lit("000000")), 1, 6),
        zone, matched,
    )
    return iso.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """'YYYY-MM-DD' text (trailing time ignored) to a date; NULL for other or impossible text."""
    iso = F.regexp_replace(text, ISO_DATE, "$1-$2-$3")
    return F.when(text.rlike(ISO_DATE), F.try_to_date(iso, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
