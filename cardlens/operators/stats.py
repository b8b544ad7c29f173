"""Aggregate reports over card tables.

Every aggregate here is decomposable or keeps a bounded buffer, so Spark
combines it inside each task before the shuffle: a group with a large share of
the rows sends one partial row (or one small buffer) per task.  The exact
median and mode keep a value-to-count map per group, whose size is the number
of distinct values (credit limits take few), not the number of rows; for
columns with many distinct values use `approx_quantiles`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1/accuracy; 10_000 gives 0.01%.
DEFAULT_ACCURACY = 10_000


def median_mode(
    df: DataFrame,
    value: str = "credit_limit",
    by: Sequence[Column | str] = (),
    *,
    median_name: str = "median_limit",
    mode_name: str = "mode_limit",
    count_name: str | None = None,
) -> DataFrame:
    """Exact median (DOUBLE, mean of the middle two for an even count) and mode.

    NULL values are ignored; repeats count.  The mode is the most frequent
    value, the lowest winning a tie.  With `by`, one row per group (NULL keys
    form a group; a group without values gets NULLs); without, one row, NULLs
    on empty input.  `count_name` adds the group's row count.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("count"))
    keys = [c for c in counts.columns if c not in (value, "count")]
    return median_mode_from_histogram(
        counts, value, keys, median_name=median_name, mode_name=mode_name, count_name=count_name
    )


def histogram(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts of each non-NULL value (per group): `by..., value, count`."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("count")
    )


def median_mode_from_histogram(
    hist: DataFrame,
    value: str,
    by: Sequence[str] = (),
    *,
    median_name: str = "median_limit",
    mode_name: str = "mode_limit",
    count_name: str | None = None,
) -> DataFrame:
    """Exact median and mode from a value histogram (`by..., value, count`).

    Values are counted by hash before they meet, so a group's last step sees
    each of its distinct values once, however many rows it has.  Rows with a
    NULL value count for `count_name` only.
    """
    value_col, n = F.col(value), F.col("count")
    aggs = [
        F.percentile(value_col.cast("double"), F.lit(0.5), n).alias(median_name),
        F.max_by(value_col, F.when(value_col.isNotNull(), F.struct(n, -value_col.cast("bigint")))).alias(mode_name),
    ]
    if count_name:
        aggs.insert(0, F.coalesce(F.sum(n), F.lit(0)).alias(count_name))
    return hist.where(n > 0).groupBy(*by).agg(*aggs)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    by: Sequence[Column | str] = (),
    *,
    accuracy: int = DEFAULT_ACCURACY,
    count_name: str | None = None,
) -> DataFrame:
    """Approximate quantiles of non-NULL `value`, within 1/accuracy of rank.

    Each group keeps a bounded quantile sketch, merged across tasks.  Results
    are values of the column, not interpolated.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    aggs = [q.alias("_q")]
    if count_name:
        aggs.insert(0, F.count(value).alias(count_name))
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(*aggs)
    keep = [c for c in out.columns if c != "_q"]
    return out.select(*keep, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def card_number_extremes(
    df: DataFrame,
    by: Column,
    *,
    with_min: bool = True,
    with_max: bool = True,
    with_count: bool = False,
    card: str = "card_number",
) -> DataFrame:
    """Per group of `by`: lowest / highest non-NULL card number and row count."""
    aggs = []
    if with_min:
        aggs.append(F.min(card).alias("min_card_number"))
    if with_max:
        aggs.append(F.max(card).alias("max_card_number"))
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("records"))
    return df.groupBy(by).agg(*aggs)


def validity_summary(df: DataFrame, by: Column, validity: Column) -> DataFrame:
    """Per group: rows, shortest / longest / mean validity and reversed cards."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(validity).alias("min_validity"),
        F.max(validity).alias("max_validity"),
        F.avg(validity).alias("avg_validity"),
        F.count_if(validity < 0).alias("reversed"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max of each column, as DOUBLE.

    One aggregation pass over the data; the five statistics are then turned
    into five rows.  Only non-NULL values count; stddev needs two of them.
    """
    stats = {
        "count": lambda c: F.count(c),
        "mean": lambda c: F.avg(c),
        "stddev": lambda c: F.stddev_samp(c),
        "min": lambda c: F.min(c),
        "max": lambda c: F.max(c),
    }
    aggs = [
        fn(F.col(c)).cast("double").alias(f"{name}__{c}")
        for name, fn in stats.items()
        for c in columns
    ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("summary"), *[F.col(f"{name}__{c}").alias(c) for c in columns])
            for name in stats
        ]
    )
    return one.select(F.inline(rows))
