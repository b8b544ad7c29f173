"""Column functions: card-number arithmetic, dates and CSV cell parsing."""

from cardlens.functions.columns import (
    card_body,
    card_label,
    card_tenth,
    format_month,
    issue_month,
    issue_year,
    parse_month,
    query_clock_expr,
    query_clock_func,
    utc_date,
    validity_days,
)
from cardlens.functions.csv_text import (
    csv_fields,
    parse_int_cell,
    parse_long_cell,
    parse_month_cell,
    parse_text_cell,
    strip_line_end,
)

__all__ = [
    "card_body",
    "card_label",
    "card_tenth",
    "csv_fields",
    "format_month",
    "issue_month",
    "issue_year",
    "parse_int_cell",
    "parse_long_cell",
    "parse_month",
    "parse_month_cell",
    "parse_text_cell",
    "query_clock_expr",
    "query_clock_func",
    "strip_line_end",
    "utc_date",
    "validity_days",
]
