"""Date parsing, date keys and fiscal attributes as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig

# The spreadsheet day-serial epoch used by the older sales export.
SERIAL_EPOCH = dt.date(1899, 12, 30)
# The serial of 9999-12-31.
LAST_SERIAL = 2_958_465


def parse_date(col: str | Column, *patterns: str, shape: str | None = None) -> Column:
    """First pattern that parses the text wins; unparseable text gives NULL.

    ``shape`` is an optional regular expression the text must match before it
    reaches the parser; text of another shape (``N/A``, ISO stamps, blanks)
    is NULL without a failed parse, which is the expensive case.
    """
    col = F.col(col) if isinstance(col, str) else col
    parsed = F.coalesce(*[F.try_to_timestamp(col, F.lit(p)).cast("date") for p in patterns])
    return F.when(col.rlike(shape), parsed) if shape else parsed


def date_key(col: str | Column) -> Column:
    """yyyyMMdd as an integer, computed rather than looked up."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def serial_to_date(col: str | Column) -> Column:
    """Day serial (with or without a fraction) to a date, halves to even.

    Text that is no number, ``NaN`` and serials past the year 9999 give NULL.
    """
    col = F.col(col) if isinstance(col, str) else col
    days = F.bround(col.try_cast("double"), 0).try_cast("int")
    return F.when(F.abs(days) <= LAST_SERIAL, F.date_add(F.lit(SERIAL_EPOCH), days))


def in_calendar(col: str | Column, cfg: WarehouseConfig) -> Column:
    """True for dates the date dimension holds."""
    d = F.col(col) if isinstance(col, str) else col
    return d.between(F.lit(cfg.calendar_start), F.lit(cfg.calendar_end))


def fiscal_year(col: str | Column, cfg: WarehouseConfig) -> Column:
    d = F.col(col) if isinstance(col, str) else col
    shift = 12 - cfg.fiscal_start_month + 1 if cfg.fiscal_start_month > 1 else 0
    return F.year(F.add_months(d, shift)).cast("int")


def fiscal_period(col: str | Column, cfg: WarehouseConfig) -> Column:
    """Month position within the fiscal year, 1 to 12."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.pmod(F.month(d) - cfg.fiscal_start_month, F.lit(12)) + 1).cast("int")


def fiscal_quarter(col: str | Column, cfg: WarehouseConfig) -> Column:
    return ((fiscal_period(col, cfg) - 1) / 3 + 1).cast("int")


def month_columns(col: str, cfg: WarehouseConfig) -> dict[str, Column]:
    """Calendar and fiscal month attributes of a date column."""
    return {
        "year": F.year(col).cast("int"),
        "month": F.month(col).cast("int"),
        "fiscal_year": fiscal_year(col, cfg),
        "fiscal_period": fiscal_period(col, cfg),
    }
