"""Sale times: parsing export and message text, and calendar parts.

Sale times are the shop's wall clock. Jobs pin the session zone to UTC
(``shopstream.session.use_wall_clock``), so a parsed time is stored and shown
exactly as written. Each accepted form is first matched by a regular
expression, then parsed by Spark's strict datetime parser, which turns an
impossible time (13th month, 30 February, hour 24, second 60) into null. There is no year 0000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# month/day/two-digit-year hour:minute; the year means 20yy.
US_SHORT_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"
# month/day/four-digit-year hour:minute.
US_LONG_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
# yyyy-MM-dd HH:mm:ss
ISO_SECOND = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _parse(text: Column, pattern: str, fmt: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def parse_iso_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a sale time, else null."""
    return _parse(text, ISO_SECOND, ISO_FORMAT)


def parse_us_wall_clock(text: Column) -> Column:
    """``M/d/yy H:mm`` (year 20yy) or ``M/d/yyyy H:mm`` text to a sale time, else null."""
    return F.coalesce(
        _parse(text, US_SHORT_YEAR, "M/d/yy H:mm"), _parse(text, US_LONG_YEAR, "M/d/yyyy H:mm")
    )


def parse_export_date(text: Column) -> Column:
    """Order-date text of an export line in any accepted form, else null."""
    return F.coalesce(parse_us_wall_clock(text), parse_iso_wall_clock(text))


def as_sale_time(wall_clock: Column) -> Column:
    """A stored wall-clock time (``timestamp_ntz`` or ``timestamp``) as a sale time.

    Sale times are ``timestamp`` values in a UTC session, so the displayed
    value is the wall clock unchanged.
    """
    return wall_clock.cast("timestamp")


def add_date_parts(df: DataFrame, time_column: str = "Sale_Date") -> DataFrame:
    """Add ``Date`` and integer ``Day``, ``Month``, ``Year`` of a sale time."""
    sale_day = F.to_date(F.col(time_column))
    return df.withColumns(
        {
            "Date": sale_day,
            "Day": F.dayofmonth(sale_day),
            "Month": F.month(sale_day),
            "Year": F.year(sale_day),
        }
    )


def format_wall_clock(ts: Column) -> Column:
    """A sale time as ``yyyy-MM-dd HH:mm:ss`` text, as the live feed carries it."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
