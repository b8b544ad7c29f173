"""Ranking within groups.

`first_record_per_group` keeps one whole record per group: the one that comes
first by card number.  It is written as `row_number() ... = 1`, which Spark
plans with a partial `WindowGroupLimit` before the shuffle, so each task sends
at most one row per group and a group holding a large share of the rows costs
no more than any other.

`rank_within_groups` numbers every row of its group.  A plain window would
sort each group inside one task; here the rows are range-partitioned on
(group, order, tie-breaker), so a large group spreads over many tasks, and
each row's number is its position inside its task plus the number of rows of
its group in earlier tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.outputs import ensure_checkpoint_dir


def _order(column: str, descending: bool) -> Column:
    # NULL counts as the lowest value either way: first ascending, last descending.
    c = F.col(column)
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def first_record_per_group(
    df: DataFrame,
    group: Column | str | Sequence[Column | str],
    order: str = "card_number",
    *,
    descending: bool = False,
    keep_rank: bool = True,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """One record per group: the lowest `order` value (highest if `descending`).

    A NULL `order` value counts lowest, so it wins an ascending group and loses
    a descending one.  Every column of `df` is kept, plus `rank` (always 1)
    unless `keep_rank` is False.  Ties are broken by `tie_breakers`, else any
    one record wins.  Rows come out by `order` descending, NULL last.
    """
    groups = list(group) if isinstance(group, (list, tuple)) else [group]
    window = Window.partitionBy(*groups).orderBy(_order(order, descending), *tie_breakers)
    out = (
        df.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") == 1)
        .orderBy(F.col(order).desc_nulls_last())
    )
    return out if keep_rank else out.drop("rank")


def rank_in_group_window(
    df: DataFrame, group: Column | str, order: str = "card_number"
) -> DataFrame:
    """`rank` = row_number() over (partition by group order by `order` NULLS FIRST).

    The textbook form; every group is sorted inside one task, so use it only
    where groups are known to be small.  `rank_within_groups` scales.
    """
    window = Window.partitionBy(group).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn("rank", F.row_number().over(window))


#: Offsets sent to every task at most, a few megabytes.
BROADCAST_ROWS = 100_000


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    *,
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `rank_col`: position from 1 within each group of `groups` by `order`.

    The same numbering as `row_number()`, rows with equal keys taking
    consecutive positions in any order.  NULL group values form one group.
    Work per task is bounded by the range partition size, not the group size.
    The positioned rows are checkpointed once so both uses of them (per-task
    counts and the final numbering) see the same partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input position breaks ties, so even a run of identical rows can be
    # split over tasks; a recomputed scan task yields the same positions.
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order) + [F.col("_tie")]
    positioned = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_task = positioned.groupBy("_part", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_task.withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    ).select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        "_first",
        "_before",
    )
    # One row for each task and group that meet: sent to every task, unless the groups are very many.
    if per_task.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    cond = F.col("_part") == F.col("_o_part")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    ranked = positioned.join(offsets, cond).withColumn(
        rank_col, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    )
    return ranked.select(*df.columns, rank_col)
