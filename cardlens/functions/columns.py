"""Derived card columns as Column expressions.

Each function takes Columns (or column names) and returns a Column, so callers
compose them with `select`, `withColumn` or `groupBy`.  All of them are
built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.csv_text import parse_month_cell

ColumnOrName = Column | str

# Suffix appended to the text of a card's tenth in the card label.
LABEL_SUFFIX = "Plastico"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def issue_year(issue_date: ColumnOrName = "issue_date") -> Column:
    """Calendar year of the issue date (INT); NULL for a NULL date."""
    return F.year(_col(issue_date))


def issue_month(issue_date: ColumnOrName = "issue_date") -> Column:
    """First day of the issue date's month (DATE), a year-and-month group key."""
    return F.trunc(_col(issue_date), "month")


def utc_date(at: ColumnOrName = "received_at") -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(at)) / 86400).cast("int"))


def validity_days(
    expiry_date: ColumnOrName = "expiry_date", issue_date: ColumnOrName = "issue_date"
) -> Column:
    """Calendar days from issue to expiry (INT); negative when expiry comes first."""
    return F.date_diff(_col(expiry_date), _col(issue_date))


def card_tenth(card_number: ColumnOrName = "card_number") -> Column:
    """Card number converted to DOUBLE and divided by 10, fraction kept.

    This does not remove the last digit, and numbers above 2^53 lose exactness
    in the conversion; use `card_body` for the exact integer form.
    """
    return _col(card_number).cast("double") / F.lit(10.0)


def card_body(card_number: ColumnOrName = "card_number") -> Column:
    """Card number without its last digit: integer division by 10, exact for BIGINT."""
    return F.call_function("div", _col(card_number), F.lit(10).cast("bigint"))


def card_label(card_number: ColumnOrName = "card_number", suffix: str = LABEL_SUFFIX) -> Column:
    """Text of `card_tenth` followed directly by `suffix`; NULL for a NULL number."""
    return F.concat(card_tenth(card_number).cast("string"), F.lit(suffix))


def format_month(date: ColumnOrName = "issue_date") -> Column:
    """A date as month-precision text `MM/yyyy`; the day is dropped."""
    return F.date_format(_col(date), "MM/yyyy")


def parse_month(text: ColumnOrName) -> Column:
    """`MM/yyyy` text to the first day of that month; anything else gives NULL."""
    return parse_month_cell(_col(text))


def query_clock_expr(alias: str = "expr_timestamp") -> Column:
    """The query's clock as text, written as a SQL expression string."""
    return F.expr(f"cast(current_timestamp() as string) as {alias}")


def query_clock_func(alias: str = "func_timestamp") -> Column:
    """The query's clock as text, written with column functions."""
    return F.current_timestamp().cast("string").alias(alias)
