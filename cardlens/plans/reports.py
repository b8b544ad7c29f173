"""Aggregate and ranking reports over card_records.

Per-year reports group by `year(issue_date)`; Spark combines each aggregate
inside every task before the shuffle, so the shuffle carries about one row per
year per task however the rows are spread over years.  Year filters are also
written on `issue_date` itself so they reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.columns import issue_month, issue_year, validity_days
from cardlens.operators.dedupe import latest_per_key
from cardlens.operators.ranking import first_record_per_group, rank_within_groups
from cardlens.operators.stats import (
    approx_quantiles,
    card_number_extremes,
    median_mode,
    validity_summary,
)
from cardlens.outputs import BatchLog, run_dir
from cardlens.plans.cards import cards
from cardlens.schema import CARD_COLUMNS, CARD_SCHEMA
from cardlens.sources.card_records import read_card_records

# Cut-off year of the "before" report and the year of the single-year report.
BEFORE_YEAR = 2024
SINGLE_YEAR = 2017

_CANONICAL = ", ".join(CARD_COLUMNS)
_YEAR = "CAST(year(issue_date) AS INTEGER)"


def _year_col():
    return issue_year().alias("issue_year")


def _mode_sql(key_expr: str, key: str) -> str:
    return (
        f"SELECT {key}, first(credit_limit ORDER BY c DESC, credit_limit) AS mode_limit FROM "
        f"(SELECT {key_expr} AS {key}, credit_limit, count(*) AS c FROM card_records "
        f"WHERE credit_limit IS NOT NULL GROUP BY ALL) GROUP BY {key}"
    )


def limit_median_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and most common credit limit over all records."""
    return median_mode(read_card_records(spark, folder).select("credit_limit"), "credit_limit")


LIMIT_MEDIAN_MODE_SQL = (
    "SELECT CAST(median(credit_limit) AS DOUBLE) AS median_limit, "
    "(SELECT credit_limit FROM card_records WHERE credit_limit IS NOT NULL "
    "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_limit FROM card_records"
)


def limit_median_mode_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and most common credit limit of each issue year."""
    return median_mode(read_card_records(spark, folder), "credit_limit", [_year_col()])


LIMIT_MEDIAN_MODE_BY_YEAR_SQL = (
    f"SELECT g.issue_year, g.median_limit, m.mode_limit FROM "
    f"(SELECT {_YEAR} AS issue_year, CAST(median(credit_limit) AS DOUBLE) AS median_limit "
    f"FROM card_records GROUP BY 1) g LEFT JOIN ({_mode_sql(_YEAR, 'issue_year')}) m "
    f"ON g.issue_year IS NOT DISTINCT FROM m.issue_year"
)


def _by_text_key(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return median_mode(read_card_records(spark, folder), "credit_limit", [key], count_name="records")


def _by_text_key_sql(key: str) -> str:
    return (
        f"SELECT g.{key}, g.records, g.median_limit, m.mode_limit FROM "
        f"(SELECT {key}, count(*) AS records, CAST(median(credit_limit) AS DOUBLE) AS median_limit "
        f"FROM card_records GROUP BY 1) g LEFT JOIN ({_mode_sql(key, key)}) m "
        f"ON g.{key} IS NOT DISTINCT FROM m.{key}"
    )


def limit_median_mode_by_issuer(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and most common credit limit of each issuing bank (exact text)."""
    return _by_text_key(spark, folder, "issuer")


LIMIT_MEDIAN_MODE_BY_ISSUER_SQL = _by_text_key_sql("issuer")


def limit_median_mode_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and most common credit limit of each card network and product."""
    return _by_text_key(spark, folder, "network")


LIMIT_MEDIAN_MODE_BY_NETWORK_SQL = _by_text_key_sql("network")


def approx_limit_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median credit limit (a value of the column, rank error 0.01%)."""
    return approx_quantiles(
        read_card_records(spark, folder), "credit_limit", [0.5], ["approx_median_limit"]
    )


def approx_validity_percentiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate validity quartiles per issue year (rank error 0.01%)."""
    df = read_card_records(spark, folder).select(
        _year_col(), validity_days().alias("validity_days")
    )
    df = df.where(F.col("issue_year").isNotNull() & F.col("validity_days").isNotNull())
    return approx_quantiles(
        df, "validity_days", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], ["issue_year"], count_name="cards"
    )


def max_card_before_year(
    spark: SparkSession, folder: str, before: int = BEFORE_YEAR
) -> DataFrame:
    """Highest card number of each issue year before `before`, newest year first."""
    return max_card_before_year_of(read_card_records(spark, folder), before)


def max_card_before_year_of(df: DataFrame, before: int = BEFORE_YEAR) -> DataFrame:
    """`max_card_before_year` over any table with issue_date and card_number."""
    # The date bound is what reaches the scan; the year test states the rule.
    kept = df.where(F.col("issue_date") < F.lit(dt.date(before, 1, 1)))
    return (
        card_number_extremes(kept, _year_col(), with_min=False)
        .where(F.col("issue_year") < before)
        .orderBy(F.col("issue_year").desc())
    )


MAX_CARD_BEFORE_YEAR_SQL = (
    f"SELECT {_YEAR} AS issue_year, max(card_number) AS max_card_number FROM card_records "
    "WHERE year(issue_date) < 2024 GROUP BY 1 ORDER BY 1 DESC"
)


def max_card_in_year(spark: SparkSession, folder: str, year: int = SINGLE_YEAR) -> DataFrame:
    """Highest card number among cards issued in `year` (no row if there are none)."""
    df = read_card_records(spark, folder).where(
        (F.col("issue_date") >= F.lit(dt.date(year, 1, 1)))
        & (F.col("issue_date") < F.lit(dt.date(year + 1, 1, 1)))
    )
    return card_number_extremes(df, _year_col(), with_min=False).where(F.col("issue_year") == year)


MAX_CARD_IN_YEAR_SQL = (
    f"SELECT {_YEAR} AS issue_year, max(card_number) AS max_card_number FROM card_records "
    "WHERE year(issue_date) = 2017 GROUP BY 1"
)


def min_card_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest card number of each issue year (NULL year included), no order."""
    return card_number_extremes(read_card_records(spark, folder), _year_col(), with_max=False)


MIN_CARD_BY_YEAR_SQL = (
    f"SELECT {_YEAR} AS issue_year, min(card_number) AS min_card_number FROM card_records GROUP BY 1"
)


def min_max_card_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest card number and record count of each issue year."""
    return card_number_extremes(read_card_records(spark, folder), _year_col(), with_count=True)


MIN_MAX_CARD_BY_YEAR_SQL = (
    f"SELECT {_YEAR} AS issue_year, min(card_number) AS min_card_number, "
    "max(card_number) AS max_card_number, count(*) AS records FROM card_records GROUP BY 1"
)


def validity_summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue year: records, shortest / longest / mean validity, reversed cards."""
    return validity_summary(read_card_records(spark, folder), _year_col(), validity_days())


VALIDITY_SUMMARY_BY_YEAR_SQL = (
    f"SELECT {_YEAR} AS issue_year, count(*) AS records, CAST(min(v) AS INTEGER) AS min_validity, "
    "CAST(max(v) AS INTEGER) AS max_validity, avg(v) AS avg_validity, "
    "count(*) FILTER (WHERE v < 0) AS reversed FROM "
    "(SELECT issue_date, date_diff('day', issue_date, expiry_date) AS v FROM card_records) GROUP BY 1"
)


def rank_cards_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every card numbered within its issue year by ascending card number (NULL first)."""
    df = read_card_records(spark, folder).select("card_number", _year_col())
    return rank_within_groups(df, ["issue_year"], [F.col("card_number").asc_nulls_first()])


RANK_CARDS_IN_YEAR_SQL = (
    f"SELECT card_number, {_YEAR} AS issue_year, CAST(row_number() OVER "
    "(PARTITION BY year(issue_date) ORDER BY card_number NULLS FIRST) AS INTEGER) AS rank "
    "FROM card_records"
)


def lowest_card_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The whole record with the lowest card number of each issue year, rank 1."""
    return first_record_per_group(cards(spark, folder), issue_year())


def lowest_card_no_rank(spark: SparkSession, folder: str) -> DataFrame:
    """`lowest_card_per_year` without the helper rank column."""
    return first_record_per_group(cards(spark, folder), issue_year(), keep_rank=False)


def highest_card_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The whole record with the highest card number of each issue year, rank 1."""
    return first_record_per_group(cards(spark, folder), issue_year(), descending=True)


def lowest_card_per_issue_month(spark: SparkSession, folder: str) -> DataFrame:
    """The record with the lowest card number of each issue year and month."""
    return first_record_per_group(cards(spark, folder), issue_month())


def lowest_card_per_issuer(spark: SparkSession, folder: str) -> DataFrame:
    """The record with the lowest card number of each issuing bank (exact text)."""
    return first_record_per_group(cards(spark, folder), "issuer")


MASTER_COLUMNS = CARD_COLUMNS + ["received_at"]
MASTER_SCHEMA = T.StructType(CARD_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])


def merge_card_master(master: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The card master after merging `updates`: latest received record per card.

    A card's row is replaced only by a record received later; merging the same
    records again, or in several batches, gives the same table.
    """
    incoming = updates.select(*MASTER_COLUMNS)
    combined = incoming if master is None else master.select(*MASTER_COLUMNS).unionByName(incoming)
    return latest_per_key(combined, "card_number", "received_at", MASTER_COLUMNS)


def upsert_card_master(
    spark: SparkSession, master_root: str, updates: DataFrame, version: int | None = None
) -> DataFrame:
    """Merge `updates` into the versioned card master at `master_root`.

    Each merge writes a new version through a `BatchLog`, so a merge repeated
    after a failure is applied once, and readers only ever see whole versions.
    Returns the new current table.
    """
    log = BatchLog(spark, master_root)
    current = log.last_committed()
    master = None if current is None else log.read("master", MASTER_SCHEMA, latest_only=True)
    nxt = (0 if current is None else current + 1) if version is None else version
    log.write(nxt, {"master": merge_card_master(master, updates)})
    return log.read("master", MASTER_SCHEMA, latest_only=True)


def card_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh card master built by merging all card records into it."""
    root = run_dir(spark, "card_master")
    return upsert_card_master(spark, root, read_card_records(spark, folder))


# Equal received_at values are settled by the other columns, larger first, NULL lowest.
CARD_MASTER_UPSERT_SQL = (
    f"SELECT {_CANONICAL}, received_at FROM card_records WHERE card_number IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY received_at DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in CARD_COLUMNS if c != "card_number")
    + ") = 1"
)


def validity_summary_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Per card network and product: records, shortest / longest / mean validity, reversed cards."""
    return validity_summary(read_card_records(spark, folder), F.col("network"), validity_days())


VALIDITY_SUMMARY_BY_NETWORK_SQL = (
    "SELECT network, count(*) AS records, CAST(min(v) AS INTEGER) AS min_validity, "
    "CAST(max(v) AS INTEGER) AS max_validity, avg(v) AS avg_validity, "
    "count(*) FILTER (WHERE v < 0) AS reversed FROM "
    "(SELECT network, date_diff('day', issue_date, expiry_date) AS v FROM card_records) GROUP BY 1"
)


def issuer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Issuer texts grouped by their trimmed, lower-cased form, where a form has several spellings.

    Columns: issuer_key, variants (the distinct spellings, sorted), records.
    Counting happens per (key, spelling) first, so a bank with many records
    costs one partial row per task and spelling.
    """
    issuers = read_card_records(spark, folder).where(F.col("issuer").isNotNull())
    per_spelling = issuers.groupBy(
        F.lower(F.trim("issuer")).alias("issuer_key"), F.col("issuer")
    ).agg(F.count(F.lit(1)).alias("records"))
    return (
        per_spelling.groupBy("issuer_key")
        .agg(
            F.array_sort(F.collect_list("issuer")).alias("variants"),
            F.sum("records").alias("records"),
        )
        .where(F.size("variants") > 1)
    )


ISSUER_NAME_VARIANTS_SQL = (
    "SELECT issuer_key, list_sort(list(DISTINCT issuer)) AS variants, count(*) AS records "
    "FROM (SELECT lower(trim(issuer)) AS issuer_key, issuer FROM card_records WHERE issuer IS NOT NULL) "
    "GROUP BY 1 HAVING count(DISTINCT issuer) > 1"
)
