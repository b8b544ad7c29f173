"""cardlens: Spark-native analytics over payment-card records.

The library turns delivered card CSV files (held as a table of text lines) and
loaded card records into typed, canonical card tables, and answers the usual
questions about them: how long cards are valid, the median and most common
credit limit, the lowest and highest card number of each issue year, and the
whole record holding that number.  Every operator is a DataFrame or Column
function built from Spark's own expressions, so Catalyst can prune, push down
and pipeline it; streaming variants keep the same results current as data
arrives.
"""

from cardlens.schema import CARD_COLUMNS, CARD_SCHEMA, CSV_HEADERS

__all__ = ["CARD_COLUMNS", "CARD_SCHEMA", "CSV_HEADERS"]
