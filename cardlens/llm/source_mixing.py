"""Mixing sources of documents to target weights.

Each source gets a budget of words from its weight.  Its documents are put in
a random order by a hash of their id, the running sum of words along that
order is taken, and the source is cut exactly where the sum meets the budget.
A budget above the source's size repeats the whole source first.

The running sum needs no task to see a whole source: the top twelve bits of the
hash split every source into 4,096 slices, slices are summed first, and each slice then starts from
the sum of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """`sizes` (source, source_size) with the target share of each source.

    Weights go to the sources by code point, NULL last, repeating.  Together
    the targets equal all sizes.  None exceeds `most_repeats` times its
    source's size: what is above goes to the others by weight, until none is
    above.  Sorting by size over weight gives that fixed point at once, as the
    capped sources are always the first in that order.
    """
    alphabetical = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(alphabetical) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth + 1).cast("double"))
    cap = F.col("source_size") * float(most_repeats)
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    rates = weighted.select(
        "*", (left / F.sum("weight").over(after)).alias("rate"), F.row_number().over(by_room).alias("nth")
    )
    # The first source that stays under its cap fixes the words per weight for itself and all after it.
    under = F.when(F.col("rate") * F.col("weight") <= cap, F.struct("nth", "rate"))
    rate = F.min(under).over(everything)["rate"]
    return rates.select("source", "source_size", F.least(cap, rate * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """`docs` with size, source_size, target and taken: how many words of each the mix takes.

    taken counts repeats; the document at the cut gives its first words only,
    so a source's taken words add up to its target, rounded.  The order
    depends on doc_id and `seed` alone, so reruns agree.  NULL texts have
    size 0 and give nothing; NULL sources form one source.  Columns named like
    a new one are replaced.
    """
    rows = docs.drop("size", "source_size", "target", "taken")
    placed = rows.select("*", n_words(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("_at"))
    placed = placed.withColumn("_slice", F.shiftright("_at", 52))

    slices = placed.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "_slice", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, most_repeats)
    plan = _with_columns_of(starts, targets, ["source"], ["source_size", "target"])

    order = Window.partitionBy("source", "_slice").orderBy("_at", "doc_id", "size")
    within = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.withColumn("_within", within)
    planned = _with_columns_of(placed, plan, ["source", "_slice"], ["_start", "source_size", "target"])
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size") - F.col("_start") - F.col("_within")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return planned.select(*rows.columns, "size", "source_size", "target", taken.cast("long").alias("taken"))


def _with_columns_of(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """`left` with `columns` of `right`, joined on `keys`, where NULL equals NULL."""
    right = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *columns)
    same = [left[k].eqNullSafe(right[f"_right_{k}"]) for k in keys]
    return left.join(right, same, "left").drop(*[f"_right_{k}" for k in keys])
