"""Date parsing rules for order, return and signup dates.

A text is first matched against the accepted forms; day-first and
month-first forms are rewritten to ISO order with one regular-expression
replacement, and the ISO text is then cast to a zone-less timestamp. The cast
is strict, so impossible dates (2024-02-30) and times (24:00:00) become null
instead of rolling over, and the session time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import _col, strip

# yyyy-M-d, yyyy-M-d H:m:s and yyyy-M-dTH:m:s (1 or 2 digit fields).
ISO_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"
# d-M-yyyy or d/M/yyyy for day first; M/d/yyyy or M-d-yyyy for month first.
DASH_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
SLASH_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _to_ntz(iso: Column) -> Column:
    return iso.try_cast("timestamp_ntz")


def parse_iso(c: Column | str) -> Column:
    """ISO forms only: yyyy-M-d with an optional ' H:m:s' or 'TH:m:s'."""
    s = strip(_col(c))
    return _to_ntz(F.when(s.rlike(ISO_PATTERN), s))


def parse_dmy(c: Column | str) -> Column:
    """DMY: the ISO forms, then d-M-yyyy and d/M/yyyy (day first)."""
    s = strip(_col(c))
    iso = (F.when(s.rlike(ISO_PATTERN), s)
           .when(s.rlike(DASH_PATTERN), F.regexp_replace(s, DASH_PATTERN, "$3-$2-$1"))
           .when(s.rlike(SLASH_PATTERN), F.regexp_replace(s, SLASH_PATTERN, "$3-$2-$1")))
    return _to_ntz(iso)


def parse_mdy(c: Column | str) -> Column:
    """MDY: the ISO forms, then M/d/yyyy and M-d-yyyy (month first)."""
    s = strip(_col(c))
    iso = (F.when(s.rlike(ISO_PATTERN), s)
           .when(s.rlike(SLASH_PATTERN), F.regexp_replace(s, SLASH_PATTERN, "$3-$1-$2"))
           .when(s.rlike(DASH_PATTERN), F.regexp_replace(s, DASH_PATTERN, "$3-$1-$2")))
    return _to_ntz(iso)
