"""Reading the card tables and projecting them onto the canonical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.schema import CARD_COLUMNS, CSV_HEADERS


def table_path(folder: str, table: str) -> str:
    """Path of `table` stored as `<folder>/<table>.parquet`."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_card_records(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded card records (canonical columns plus source_file, received_at)."""
    return spark.read.parquet(table_path(folder, "card_records"))


def read_issued_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The day-precision card issue log (issue_date, card_number)."""
    return spark.read.parquet(table_path(folder, "issued_cards"))


def read_card_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered card CSV files, one row per text line."""
    return spark.read.parquet(table_path(folder, "card_file_lines"))


def canonical_cards(df: DataFrame) -> DataFrame:
    """The ten canonical card columns in their fixed order, values unchanged.

    A `select`, so a missing column fails at analysis time and Catalyst prunes
    every other column from the scan.
    """
    return df.select(*CARD_COLUMNS)


def rename_headers(df: DataFrame) -> DataFrame:
    """CSV header names to canonical names; other columns are dropped."""
    return df.select(*[F.col(f"`{h}`").alias(c) for h, c in CSV_HEADERS.items()])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name lower-cased; spaces and values unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])
