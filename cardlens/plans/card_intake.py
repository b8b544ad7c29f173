"""Taking delivered card files in: every field as delivered, an audit per file, and the merge into the card master."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.outputs import run_dir
from cardlens.plans.card_files import PARSED_CARD_LINES_SQL, read_card_load, write_card_load
from cardlens.plans.reports import upsert_card_master
from cardlens.schema import CARD_COLUMNS
from cardlens.sources.card_files import header_layouts, parse_card_files, split_lines
from cardlens.sources.card_records import read_card_file_lines, read_card_records

#: A signed 64-bit number has up to nineteen digits.
_DIGITS = range(19)


def delivered_fields(lines: DataFrame) -> DataFrame:
    """file_name, line_no, position (from 1), header and value of every field of every data line.

    Empty and missing fields are NULL; lines and headers of unequal length
    keep the fields that have no partner.
    """
    data = split_lines(lines, header_layouts(lines), ["header"])
    header = F.coalesce("header", F.array().cast("array<string>"))
    pairs = F.arrays_zip(header.alias("header"), F.col("_fields").alias("value"))
    fields = data.select("file_name", "line_no", F.posexplode(pairs).alias("at", "field"))
    text = lambda name: F.nullif(F.col("field")[name], F.lit("")).alias(name)
    return fields.select("file_name", "line_no", (F.col("at") + 1).alias("position"), text("header"), text("value"))


def card_file_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered field under its own header, expected or not."""
    return delivered_fields(read_card_file_lines(spark, folder))


def has_valid_check_digit() -> Column:
    """Whether `card_number` passes the check-digit test of payment cards (Luhn)."""

    def share(place: int) -> Column:
        digit = F.expr(f"card_number div {10**place} % 10")
        return digit if place % 2 == 0 else F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return reduce(add, map(share, _DIGITS)) % 10 == 0


def audited_files(lines: DataFrame) -> DataFrame:
    """Per file: lines loaded and rejected, and loaded cards that are incomplete, invalid, reversed or repeated."""
    loaded = F.col("reason").isNull()
    missing = reduce(or_, [F.col(c).isNull() for c in CARD_COLUMNS])
    counts = parse_card_files(lines).groupBy("file_name").agg(
        F.count_if(loaded).alias("loaded"),
        F.count_if(~loaded).alias("rejected"),
        F.count_if(loaded & missing).alias("incomplete"),
        F.count_if(loaded & ~has_valid_check_digit()).alias("invalid_number"),
        F.count_if(loaded & (F.col("expiry_date") < F.col("issue_date"))).alias("reversed"),
        F.count_distinct(F.when(loaded, F.struct(*CARD_COLUMNS))).alias("distinct"),
    )
    counts = counts.withColumn("repeated", F.col("loaded") - F.col("distinct")).drop("distinct")
    return lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)


def audit_card_files(spark: SparkSession, folder: str) -> DataFrame:
    """What loading makes of each delivered file, and which of its cards look wrong."""
    return audited_files(read_card_file_lines(spark, folder))


_AUDIT_COLUMNS = ["loaded", "rejected", "incomplete", "invalid_number", "reversed", "repeated"]

AUDIT_CARD_FILES_SQL = f"""
WITH parsed AS ({PARSED_CARD_LINES_SQL}),
digits AS (
  SELECT *, list_transform(range(len(card_number::VARCHAR)),
                           lambda i: CAST(reverse(card_number::VARCHAR)[i + 1] AS INTEGER) * (1 + i % 2)) AS d
  FROM parsed WHERE reason IS NULL),
loaded AS (
  SELECT file_name, count(*) AS loaded,
         count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in CARD_COLUMNS)}) AS incomplete,
         count(*) FILTER (WHERE list_sum(list_transform(d, lambda x: CASE WHEN x > 9 THEN x - 9 ELSE x END)) % 10 <> 0)
           AS invalid_number,
         count(*) FILTER (WHERE expiry_date < issue_date) AS reversed,
         count(*) - count(DISTINCT ({", ".join(CARD_COLUMNS)})) AS repeated
  FROM digits GROUP BY 1),
rejected AS (SELECT file_name, count(*) AS rejected FROM parsed WHERE reason IS NOT NULL GROUP BY 1)
SELECT file_name, {", ".join(f"coalesce({c}, 0) AS {c}" for c in _AUDIT_COLUMNS)}
FROM (SELECT DISTINCT file_name FROM card_file_lines) LEFT JOIN loaded USING (file_name) LEFT JOIN rejected USING (file_name)
"""


def take_in_card_files(spark: SparkSession, lines: DataFrame, master_root: str, out_dir: str) -> DataFrame:
    """Load `lines` once and merge the loaded cards into the card master at `master_root`; returns the new master.

    The load table under `out_dir` keeps the rejected lines with their
    reasons.  A card counts as received when its file first arrived, so a late
    file never replaces a newer record.
    """
    loaded = read_card_load(spark, write_card_load(lines, out_dir), "loaded")
    arrivals = lines.groupBy("file_name").agg(F.min("arrived_at").alias("received_at"))
    return upsert_card_master(spark, master_root, loaded.join(arrivals, "file_name"))


def card_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """The card master of all received records and all delivered files."""
    master = run_dir(spark, "card_master")
    upsert_card_master(spark, master, read_card_records(spark, folder))
    return take_in_card_files(spark, read_card_file_lines(spark, folder), master, run_dir(spark, "card_intake"))


CARD_INTAKE_JOB_SQL = f"""
WITH arrivals AS (SELECT file_name, min(arrived_at) AS received_at FROM card_file_lines GROUP BY 1),
received AS (
  SELECT {", ".join(CARD_COLUMNS)}, received_at FROM card_records
  UNION ALL
  SELECT {", ".join(CARD_COLUMNS)}, received_at FROM ({PARSED_CARD_LINES_SQL}) JOIN arrivals USING (file_name)
  WHERE reason IS NULL)
SELECT * FROM received WHERE card_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY received_at DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c in CARD_COLUMNS if c != "card_number")}) = 1
"""
