"""The whole card reporting job, from delivered files to written reports.

Steps: load the delivered CSV files (typed by their headers, rejected lines
quarantined), then write five tables: the cards' schema, the validity of every
card, the exact median and mode of credit limits, the highest card number of
each issue year before the cut-off (newest first), and the lowest card number
of each issue year.  All of them read the written card table, so the parse
runs once.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.columns import issue_year, validity_days
from cardlens.operators.stats import card_number_extremes, median_mode
from cardlens.outputs import run_dir
from cardlens.plans.card_files import read_card_load, write_card_load
from cardlens.plans.reports import max_card_before_year_of
from cardlens.schema import CARD_COLUMNS
from cardlens.sources.card_records import read_card_file_lines

log = logging.getLogger(__name__)

#: The tables that the job writes, and their columns.
REPORTS = {
    "card_schema": "column_name string, data_type string",
    "card_validity": "file_name string, line_no int, card_number bigint, validity_days int",
    "limit_summary": "median_limit double, mode_limit int",
    "max_card_before_year": "issue_year int, card_number bigint",
    "min_card_by_year": "issue_year int, card_number bigint",
}


def run_card_report_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the job over `lines`; returns the path of every table it wrote."""
    out = out_dir.rstrip("/")
    load = write_card_load(lines, out)
    cards = read_card_load(spark, load, "loaded")
    fields = cards.select(*CARD_COLUMNS).schema
    log.info("loaded card table schema:\n%s", fields.treeString())
    types = [(f.name, f.dataType.simpleString()) for f in fields]
    highest = max_card_before_year_of(cards).withColumnRenamed("max_card_number", "card_number")
    lowest = card_number_extremes(cards, issue_year().alias("issue_year"), with_max=False)
    reports = {
        "card_schema": spark.createDataFrame(types, REPORTS["card_schema"]),
        "card_validity": cards.select("file_name", "line_no", "card_number", validity_days().alias("validity_days")),
        "limit_summary": median_mode(cards, "credit_limit"),
        "max_card_before_year": highest,
        "min_card_by_year": lowest.withColumnRenamed("min_card_number", "card_number"),
    }
    paths = {"card_load": load}
    for name, df in reports.items():
        paths[name] = f"{out}/{name}"
        df.write.parquet(paths[name])
    return paths


def card_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reporting job over `folder`'s delivered files.

    Returns the per-year report it wrote: highest card number of each issue
    year before the cut-off, newest first.
    """
    paths = run_card_report_job(spark, read_card_file_lines(spark, folder), run_dir(spark, "card_report"))
    report = spark.read.schema(REPORTS["max_card_before_year"]).parquet(paths["max_card_before_year"])
    return report.withColumnRenamed("card_number", "max_card_number").orderBy(F.col("issue_year").desc())


def card_report_job_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reporting job and return the rows of all its tables, told apart by table_name."""
    paths = run_card_report_job(spark, read_card_file_lines(spark, folder), run_dir(spark, "card_report"))
    tables = [
        spark.read.schema(columns).parquet(paths[name]).withColumn("table_name", F.lit(name))
        for name, columns in REPORTS.items()
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return together.select(
        "table_name", "column_name", "data_type", "file_name", "line_no", "issue_year",
        "card_number", "validity_days", "median_limit", "mode_limit",
    )
