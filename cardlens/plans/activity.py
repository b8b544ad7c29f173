"""Distinct active cards of each bank by month, kept as small stored counts that later records add to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.columns import utc_date
from cardlens.outputs import BatchLog, run_dir
from cardlens.sources.card_records import read_card_records

#: A sketch has 2^14 registers: a standard error of 0.8 %, and 16 KB at most.
SKETCH_BITS = 14

#: Months that count as the past year, the current one included.
YEAR = 12

_COUNTS_SCHEMA = T.StructType(
    [T.StructField("issuer", T.StringType()), T.StructField("month", T.DateType()), T.StructField("cards", T.BinaryType())]
)


def monthly_sketches(records: DataFrame) -> DataFrame:
    """issuer, month and a sketch of the distinct card numbers in the issuer's records received in that UTC month."""
    month = F.trunc(utc_date("received_at"), "month").alias("month")
    return records.groupBy("issuer", month).agg(F.hll_sketch_agg("card_number", SKETCH_BITS).alias("cards"))


def add_activity(spark: SparkSession, root: str, records: DataFrame, batch_id: int) -> None:
    """Add the counts of one batch of `records` to those stored under `root`; a batch added before is left alone.

    Only the batch is read.  Batches may come in any order and may repeat
    records of earlier ones, which changes nothing.
    """
    BatchLog(spark, root).write(batch_id, {"sketches": monthly_sketches(records)})


def active_cards(spark: SparkSession, root: str) -> DataFrame:
    """issuer, month, cards_month and cards_year from the counts stored under `root`.

    cards_year covers the month and the eleven before it.  Both are estimates,
    with a standard error below 1 %; small numbers are exact or nearly so.
    """
    stored = BatchLog(spark, root).read("sketches", _COUNTS_SCHEMA)
    monthly = stored.groupBy("issuer", "month").agg(F.hll_union_agg("cards").alias("cards"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(YEAR - 1))).alias("ahead")
    counted = monthly.select("*", ahead).groupBy("issuer", F.add_months("month", F.col("ahead")).alias("month"))
    own = F.max(F.when(F.col("ahead") == 0, F.hll_sketch_estimate("cards")))
    year = F.hll_sketch_estimate(F.hll_union_agg("cards"))
    return counted.agg(own.alias("cards_month"), year.alias("cards_year")).where(F.col("cards_month").isNotNull())


def active_cards_by_issuer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active cards of each bank and month, and over the past twelve months."""
    root = run_dir(spark, "card_activity")
    add_activity(spark, root, read_card_records(spark, folder), 0)
    return active_cards(spark, root)


#: The exact numbers that the estimates stand for.
ACTIVE_CARDS_BY_ISSUER_SQL = """
WITH active AS (
  SELECT DISTINCT issuer, CAST(date_trunc('month', CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, card_number
  FROM card_records),
months AS (SELECT DISTINCT issuer, month FROM active)
SELECT m.issuer, m.month, count(DISTINCT card_number) FILTER (WHERE a.month = m.month) AS cards_month,
       count(DISTINCT card_number) AS cards_year
FROM months m JOIN active a ON a.issuer IS NOT DISTINCT FROM m.issuer AND a.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY 1, 2
"""
