"""Date-time parsing and calendar helpers.

Invoice dates arrive as text in one of two layouts.  They are parsed into a
``timestamp_ntz`` exactly as written: no time zone is applied, so a local time
inside a daylight-saving gap keeps its wall-clock value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice_date layouts, tried in this order.
INVOICE_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")

# Cheap shape tests that pick the layout before the parser runs, so rows of one
# layout never go through the other layout's failure path.
LAYOUT_SHAPES = {
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "M/d/yyyy H:mm": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$",
}


def parse_local_datetime(text: Column, formats=INVOICE_DATE_FORMATS) -> Column:
    """Parse text into ``timestamp_ntz`` with the first layout that fits, else null.

    ``try_to_timestamp`` only decides whether a layout fits; the value comes
    from ``to_timestamp_ntz`` so that no session time zone can shift it.
    """
    parsed = None
    for fmt in formats:
        fits = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
        if fmt in LAYOUT_SHAPES:
            fits = text.rlike(LAYOUT_SHAPES[fmt]) & fits
        value = F.to_timestamp_ntz(text, F.lit(fmt))
        parsed = F.when(fits, value) if parsed is None else parsed.when(fits, value)
    return parsed


def local_moment(moment: dt.datetime) -> Column:
    """A literal date-time without a zone, to the second."""
    return F.to_timestamp_ntz(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")), F.lit("yyyy-MM-dd HH:mm:ss"))


def is_bad_date(text: Column, formats=INVOICE_DATE_FORMATS) -> Column:
    """True when the text is present but fits none of the layouts."""
    return text.isNotNull() & parse_local_datetime(text, formats).isNull()


def month_end(ts: Column) -> Column:
    """Last calendar day of the month of a date-time."""
    return F.last_day(F.to_date(ts))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole elapsed days between two ``timestamp_ntz`` values, floored.

    Subtracting NTZ values yields a day-time interval whose day field counts
    full 24-hour periods; calendar midnights play no part.  ``later`` must not
    precede ``earlier``.
    """
    return F.extract(F.lit("DAY"), later - earlier).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
