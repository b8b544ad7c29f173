"""Record-level queries over card_records: projections, filters and derived columns.

None of these shuffles: each is a scan plus one projection (and a filter),
pipelined in whole-stage code generation, with only the columns it names
read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import (
    card_body,
    card_label as card_label_column,
    card_tenth as card_tenth_column,
    format_month as format_month_column,
    issue_year as issue_year_column,
    parse_month as parse_month_column,
    query_clock_expr,
    query_clock_func,
    validity_days as validity_days_column,
)
from cardlens.operators.dedupe import dedupe_records
from cardlens.operators.stats import describe_numeric
from cardlens.schema import CARD_COLUMNS, CARD_SCHEMA
from cardlens.sources.card_records import canonical_cards as project_canonical
from cardlens.sources.card_records import read_card_records

# The threshold the card-number filters compare the tenth of a card number with.
TENTH_THRESHOLD = 3.096594393084e12

# Name under which `sql_view` registers the canonical card table.
CARDS_VIEW = "cards"

NUMERIC_CARD_COLUMNS = ["card_number", "security_code", "billing_day", "pin", "credit_limit"]

_CANONICAL = ", ".join(CARD_COLUMNS)


def cards(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical card table of `folder`'s card_records."""
    return project_canonical(read_card_records(spark, folder))


def canonical_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Card records projected onto the ten canonical columns, in order."""
    return cards(spark, folder)


CANONICAL_CARDS_SQL = f"SELECT {_CANONICAL} FROM card_records"


def preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """A first look: `rows` canonical records with their validity in days."""
    c = cards(spark, folder)
    return c.withColumn("validity_days", validity_days_column()).limit(rows)


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Only the issuing bank and the card number of every record."""
    return read_card_records(spark, folder).select("issuer", "card_number")


SELECT_COLUMNS_SQL = "SELECT issuer, card_number FROM card_records"


def sql_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Written as SQL text: the card number as text and the security code plus 1000."""
    return read_card_records(spark, folder).selectExpr(
        "card_number",
        "cast(card_number as string) as card_text",
        "try_add(security_code, 1000) as shifted_code",
    )


SQL_PROJECTION_SQL = (
    "SELECT card_number, CAST(card_number AS VARCHAR) AS card_text, "
    "security_code + 1000 AS shifted_code FROM card_records"
)


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the canonical card table as view `cards` and select it back with SQL."""
    cards(spark, folder).createOrReplaceTempView(CARDS_VIEW)
    return spark.sql(f"SELECT * FROM {CARDS_VIEW}")


SQL_VIEW_SQL = CANONICAL_CARDS_SQL


def _with_tenth(spark: SparkSession, folder: str) -> DataFrame:
    return read_card_records(spark, folder).select(
        "card_number", card_tenth_column().alias("card_tenth")
    )


def filter_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose tenth (a DOUBLE) exceeds the threshold."""
    return _with_tenth(spark, folder).where(F.col("card_tenth") > F.lit(TENTH_THRESHOLD))


FILTER_THRESHOLD_SQL = (
    "SELECT card_number, card_number::DOUBLE / 10 AS card_tenth FROM card_records "
    "WHERE card_number::DOUBLE / 10 > 3.096594393084E12"
)


def filter_chained(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold filter, then cards whose number exceeds its own tenth."""
    return filter_threshold(spark, folder).where(
        F.col("card_number").cast("double") > F.col("card_tenth")
    )


FILTER_CHAINED_SQL = FILTER_THRESHOLD_SQL + " AND card_number::DOUBLE > card_number::DOUBLE / 10"


def filter_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose number equals its own tenth: only the number zero."""
    return (
        _with_tenth(spark, folder)
        .where(F.col("card_number").cast("double") == F.col("card_tenth"))
        .select("card_number")
    )


FILTER_EQUAL_SQL = (
    "SELECT card_number FROM card_records WHERE card_number::DOUBLE = card_number::DOUBLE / 10"
)


def card_tenth(spark: SparkSession, folder: str) -> DataFrame:
    """Each card number divided by ten as a DOUBLE, fraction kept."""
    return _with_tenth(spark, folder)


CARD_TENTH_SQL = "SELECT card_number, card_number::DOUBLE / 10 AS card_tenth FROM card_records"


def card_without_last_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Each card number without its last digit, exact integer division."""
    return read_card_records(spark, folder).select("card_number", card_body().alias("card_body"))


CARD_WITHOUT_LAST_DIGIT_SQL = "SELECT card_number, card_number // 10 AS card_body FROM card_records"


def card_label(spark: SparkSession, folder: str) -> DataFrame:
    """A text label per card: the text of its tenth followed by `Plastico`."""
    return read_card_records(spark, folder).select("card_number", card_label_column().alias("label"))


# Java writes a double of magnitude 1e7 or more as d.dddE<exp> with the fewest
# digits that identify it; DuckDB writes the same shortest digits in plain form.
CARD_LABEL_SQL = """
SELECT card_number,
       CASE WHEN t IS NULL THEN NULL
            WHEN abs(t) < 1e7 THEN CASE WHEN contains(s, '.') THEN s ELSE s || '.0' END || 'Plastico'
            ELSE d[1] || '.' || coalesce(nullif(rtrim(d[2:], '0'), ''), '0') || 'E'
                 || (length(split_part(s, '.', 1)) - 1) || 'Plastico'
       END AS label
FROM (SELECT card_number, t, s, replace(s, '.', '') AS d
      FROM (SELECT card_number, card_number::DOUBLE / 10 AS t,
                   CAST(card_number::DOUBLE / 10 AS VARCHAR) AS s FROM card_records))
"""


def query_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Every card with the query's clock as text, once from SQL text, once from functions."""
    return read_card_records(spark, folder).select(
        "card_number", query_clock_expr("expr_timestamp"), query_clock_func("func_timestamp")
    )


def parse_month(spark: SparkSession, folder: str) -> DataFrame:
    """Issue dates written as `MM/yyyy` text, parsed back to the month's first day."""
    text = format_month_column("issue_date")
    return read_card_records(spark, folder).select(
        "card_number", parse_month_column(text).alias("parsed_date")
    )


PARSE_MONTH_SQL = (
    "SELECT card_number, CAST(date_trunc('month', issue_date) AS DATE) AS parsed_date FROM card_records"
)


def format_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's issue date as `MM/yyyy` text."""
    return read_card_records(spark, folder).select(
        "card_number", format_month_column("issue_date").alias("issue_month")
    )


FORMAT_MONTH_SQL = "SELECT card_number, strftime(issue_date, '%m/%Y') AS issue_month FROM card_records"


def validity_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every canonical card with the days from issue to expiry."""
    return cards(spark, folder).withColumn("validity_days", validity_days_column())


VALIDITY_DAYS_SQL = (
    f"SELECT {_CANONICAL}, CAST(date_diff('day', issue_date, expiry_date) AS INTEGER) AS validity_days "
    "FROM card_records"
)


def issue_year(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar year each card was issued in."""
    return read_card_records(spark, folder).select(
        "card_number", issue_year_column().alias("issue_year")
    )


ISSUE_YEAR_SQL = "SELECT card_number, CAST(year(issue_date) AS INTEGER) AS issue_year FROM card_records"


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Name and type of each canonical column, in order, from the table's schema."""
    fields = cards(spark, folder).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


SCHEMA_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')" for i, f in enumerate(CARD_SCHEMA.fields)
) + ") AS t(position, column_name, data_type)"


def describe_cards(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max of each numeric card column, as DOUBLE."""
    return describe_numeric(read_card_records(spark, folder), NUMERIC_CARD_COLUMNS)


def _describe_sql() -> str:
    stats = {
        "count": "count({c})::DOUBLE",
        "mean": "avg({c})::DOUBLE",
        "stddev": "stddev_samp({c})::DOUBLE",
        "min": "min({c})::DOUBLE",
        "max": "max({c})::DOUBLE",
    }
    parts = [
        f"SELECT '{name}' AS summary, "
        + ", ".join(f"{expr.format(c=c)} AS {c}" for c in NUMERIC_CARD_COLUMNS)
        + " FROM card_records"
        for name, expr in stats.items()
    ]
    return " UNION ALL ".join(parts)


DESCRIBE_CARDS_SQL = _describe_sql()


def dedupe_card_records(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each exactly repeated card record (all twelve columns)."""
    return dedupe_records(read_card_records(spark, folder))


DEDUPE_CARD_RECORDS_SQL = "SELECT DISTINCT * FROM card_records"
