"""Reports over the day-precision card issue log (issue_date, card_number)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import issue_year, utc_date
from cardlens.operators.ranking import first_record_per_group, rank_within_groups
from cardlens.operators.stats import card_number_extremes
from cardlens.sources.card_records import read_card_records, read_issued_cards


def lowest_issued_card_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue year, the (issue_date, card_number) row with the lowest number, rank 1."""
    return first_record_per_group(read_issued_cards(spark, folder), issue_year())


def highest_issued_card_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue year, the row with the highest card number, rank 1."""
    return first_record_per_group(read_issued_cards(spark, folder), issue_year(), descending=True)


def issued_card_extremes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest card number and row count per issue year, newest first."""
    return card_number_extremes(
        read_issued_cards(spark, folder), issue_year().alias("issue_year"), with_count=True
    ).orderBy(F.col("issue_year").desc())


ISSUED_CARD_EXTREMES_BY_YEAR_SQL = (
    "SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, min(card_number) AS min_card_number, "
    "max(card_number) AS max_card_number, count(*) AS records FROM issued_cards "
    "GROUP BY 1 ORDER BY 1 DESC"
)


def rank_issued_cards_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue-log row numbered within its issue year by ascending card number."""
    df = read_issued_cards(spark, folder).select(
        "issue_date", "card_number", issue_year().alias("issue_year")
    )
    return rank_within_groups(df, ["issue_year"], [F.col("card_number").asc_nulls_first()])


def with_issue_day(records: DataFrame, issued: DataFrame) -> DataFrame:
    """`records` with `issued_on`: the card's latest issue date in `issued` by the UTC day the record was received.

    NULL where the record has no card number, or the log has no issue of the
    card up to that day.  The log is first reduced to the set of issue dates of
    each card, inside each task.  A set holds a day once and so stays small
    however often the log repeats a card, and each record meets one row.
    """
    dates = issued.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(F.collect_set("issue_date").alias("_dates"))
    received = utc_date("received_at")
    latest = F.array_max(F.filter("_dates", lambda date: date <= received))
    return records.join(dates, "card_number", "left").select(*[records[c] for c in records.columns], latest.alias("issued_on"))


def add_issue_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every card record with the exact day of the card's latest issue when the record arrived."""
    return with_issue_day(read_card_records(spark, folder), read_issued_cards(spark, folder))


ADD_ISSUE_DAY_SQL = """
WITH records AS (SELECT row_number() OVER () AS id, * FROM card_records),
issues AS (
  SELECT id, max(i.issue_date) AS issued_on FROM records r JOIN issued_cards i
  ON r.card_number = i.card_number AND i.issue_date <= CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) GROUP BY id)
SELECT records.* EXCLUDE id, issued_on FROM records LEFT JOIN issues USING (id)
"""
