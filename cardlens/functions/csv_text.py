"""CSV text handling as Spark expressions.

A delivered card file is stored one text line per row.  These functions split
a line into fields and turn cells into typed values without leaving the JVM:
the tokenizer is a single `regexp_extract_all` and cells are checked with
anchored patterns before `try_cast`, so bad input becomes NULL (or a flag)
instead of an error, whatever the session's ANSI setting.

Rules: fields are comma separated; a field wrapped in double quotes may hold
commas, and two double quotes inside it stand for one; one trailing carriage
return is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading comma: a closed quoted field, a quoted field left
# open until the end of the line, or plain text up to the next comma.
# Possessive repeats keep no way back, so a field may have any length.
_FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|"(?:[^"]|"")*+\z|[^,]*+)'
_CLOSED_PATTERN = r'^"(?:[^"]|"")*+"\z'
_OPEN_PATTERN = r'^"(?:[^"]|"")*+\z'

# Cell formats.
DIGITS_PATTERN = r"^[0-9]+\z"
MONTH_PATTERN = r"^(0[1-9]|1[0-2])/[0-9]{4}\z"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank_line(line: Column) -> Column:
    """True for an empty line, or one holding only the carriage return."""
    return (line == "") | (line == "\r")


def _unquote(field: Column) -> Column:
    inner_closed = F.substring(field, F.lit(2), F.length(field) - 2)
    inner_open = F.substring(field, F.lit(2), F.length(field))
    return (
        F.when(
            field.rlike(_CLOSED_PATTERN),
            F.regexp_replace(inner_closed, '""', '"'),
        )
        .when(field.rlike(_OPEN_PATTERN), F.regexp_replace(inner_open, '""', '"'))
        .otherwise(field)
    )


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the line's fields, quotes removed; an empty line gives [''].

    Lines without a double quote, the common case, are split on commas
    directly; only quoted lines go through the pattern.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), F.lit(1))
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(line, ",", -1))


def parse_long_cell(cell: Column) -> Column:
    """Digits that fit a signed 64-bit integer, leading zeros allowed; else NULL."""
    return F.when(cell.rlike(DIGITS_PATTERN), cell.try_cast("bigint"))


def parse_int_cell(cell: Column) -> Column:
    """Digits that fit a signed 32-bit integer, leading zeros allowed; else NULL."""
    return F.when(cell.rlike(DIGITS_PATTERN), cell.try_cast("int"))


def parse_month_cell(cell: Column) -> Column:
    """Exactly `MM/yyyy` with month 01-12 to that month's first day; else NULL."""
    return F.when(
        cell.rlike(MONTH_PATTERN),
        F.make_date(
            F.substring(cell, 4, 4).try_cast("int"),
            F.substring(cell, 1, 2).try_cast("int"),
            F.lit(1),
        ),
    )


def repaired_month(cell: Column) -> Column:
    """`M/yyyy` and `yyyy-MM` rewritten as `MM/yyyy`; any other text unchanged."""
    padded = F.regexp_replace(cell, r"^([1-9]/[0-9]{4})\z", "0$1")
    return F.regexp_replace(padded, r"^([0-9]{4})-([0-9]{2})\z", "$2/$1")


def repaired_whole_number(cell: Column) -> Column:
    """Digits without a decimal part that is all zeros, as in `2500.00`; any other text unchanged."""
    return F.regexp_replace(cell, r"^([0-9]+)\.0+\z", "$1")


def parse_text_cell(cell: Column) -> Column:
    """Text kept verbatim, spaces included; an empty cell is NULL."""
    return F.when(cell != "", cell)
