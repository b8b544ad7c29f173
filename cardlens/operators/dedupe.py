"""Removing repeated records and keeping the latest record per card."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULLs compare equal.

    Planned as an aggregation on every column, combined inside each task
    first, so a row repeated very often is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def latest_per_key(
    df: DataFrame,
    key: str = "card_number",
    order: str = "received_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """For each non-NULL `key`, the row with the greatest `order` value.

    Implemented as `max(struct(order, ...))` per key: an aggregate with a
    partial step, so a key re-sent many times is reduced inside each task.
    Equal `order` values are settled by the remaining columns, which makes the
    result the same however the input is split into batches.
    """
    keep = [c for c in (columns or df.columns) if c not in (key, order)]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in keep])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in keep], F.col(f"_latest.{order}").alias(order))
    )
