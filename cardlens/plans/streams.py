"""Streaming queries run to completion over the tables of a folder.

Each call starts its job with an available-now trigger over the folder's
table, waits until everything present has been processed, and returns the
job's result as a batch DataFrame.  Output and checkpoint go to a fresh
folder of the shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.outputs import run_dir
from cardlens.sources.card_records import table_path
from cardlens.streaming.aggregates import (
    EXTREMES_SCHEMA,
    LIMIT_STATS_SCHEMA,
    read_snapshot,
    start_limit_median_mode,
    start_year_extremes,
)
from cardlens.streaming.card_files import read_streamed_outcomes, start_card_file_load


def stream_load_card_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered card files loaded by the streaming loader; same rows as the batch load."""
    out = run_dir(spark, "stream_card_load")
    query = start_card_file_load(
        spark, table_path(folder, "card_file_lines"), f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return read_streamed_outcomes(spark, f"{out}/table", "loaded")


def stream_card_extremes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year card number extremes and counts, maintained by a streaming aggregation."""
    out = run_dir(spark, "stream_year_extremes")
    query = start_year_extremes(
        spark, table_path(folder, "card_records"), f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return read_snapshot(spark, f"{out}/table", EXTREMES_SCHEMA)


def stream_limit_median_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Exact credit-limit median and mode, maintained by a streaming aggregation."""
    out = run_dir(spark, "stream_limit_stats")
    query = start_limit_median_mode(
        spark, table_path(folder, "card_records"), f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return read_snapshot(spark, f"{out}/table", LIMIT_STATS_SCHEMA)
