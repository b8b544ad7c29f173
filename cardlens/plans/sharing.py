"""Copies of the card tables for analysts: cards can be followed, but not identified by number, name or code."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.outputs import run_dir
from cardlens.sources.card_records import read_card_records, read_issued_cards

#: What analysts get of each table, beside the token that stands for the card number.
SHARED_COLUMNS = {
    "card_records": ["issuer", "network", "issue_date", "expiry_date", "billing_day", "credit_limit", "received_at"],
    "issued_cards": ["issue_date"],
}

#: Block length of SHA-256 in bytes, and the two bytes that HMAC mixes into its key.
_BLOCK, _INNER, _OUTER = 64, 0x36, 0x5C


def keyed_token(spark: SparkSession, value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of the text of `value` under `key`, in hex; NULL for NULL.

    The key reaches Spark as the row of a small table, not as a literal, so
    that query plans and event logs don't show it.
    """
    if not 16 <= len(key) <= _BLOCK:
        raise ValueError(f"the key must have 16 to {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    pads = spark.createDataFrame([tuple(bytearray(b ^ mix for b in padded) for mix in (_INNER, _OUTER))], "i binary, o binary")
    inner = F.sha2(F.concat(pads.select("i").scalar(), value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(pads.select("o").scalar(), F.unhex(inner)), 256)


def write_shared_tables(tables: dict[str, DataFrame], key: bytes, out_dir: str) -> dict[str, str]:
    """Write the shared form of each of `tables` (named as in SHARED_COLUMNS) under `out_dir`; returns their paths.

    A shared table has `card_token` in place of the card number and only the
    columns listed for it.  Equal card numbers have equal tokens in all tables
    and all runs with the same key.
    """
    paths = {}
    for name, table in tables.items():
        token = keyed_token(table.sparkSession, F.col("card_number"), key)
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        table.select(token.alias("card_token"), *SHARED_COLUMNS[name]).write.parquet(paths[name])
    return paths


def share_card_tables(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Card records and issue log as analysts get them, written as two tables and returned as one.

    `key` decides the tokens.  Keep it and pass it again for tokens that match
    those of earlier copies; without one, a key is drawn for this copy alone.
    """
    tables = {"card_records": read_card_records(spark, folder), "issued_cards": read_issued_cards(spark, folder)}
    paths = write_shared_tables(tables, key or secrets.token_bytes(32), run_dir(spark, "shared_cards"))
    records, issued = (spark.read.parquet(path).withColumn("table_name", F.lit(name)) for name, path in paths.items())
    columns = ["table_name", "card_token", *SHARED_COLUMNS["card_records"]]
    return records.unionByName(issued, allowMissingColumns=True).select(*columns)
