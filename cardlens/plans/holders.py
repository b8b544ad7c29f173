"""Card holders whose names are spelled almost alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.sources.card_records import read_card_records


def holder_names(records: DataFrame) -> DataFrame:
    """name and cards: distinct card numbers of each holder name, ignoring case and extra spaces; no empty names."""
    name = F.regexp_replace(F.trim(F.lower("holder")), " +", " ").alias("name")
    pairs = records.select(name, "card_number").where(F.col("name") != "").distinct()
    return pairs.groupBy("name").agg(F.count("card_number").alias("cards"))


#: Names meet where they agree in all but a stretch of so many characters.
_STRETCH = 4


def one_character_apart(names: DataFrame) -> DataFrame:
    """Pairs of `names` (distinct `name`, with `cards`) that one inserted, left-out or replaced character turns into each other.

    Columns: name_a, name_b, cards_a, cards_b, name_a being the lower by code
    points.  Names that differ by another initial only are no pair; an initial
    stands between a space, or the start, and a point.

    Each name is cut into stretches and sent, for each of them, to the names
    that are the same outside the stretch.  There it is listed without the
    stretch's first character, without its second, and so on.  Two names of
    equal length meet where both leave out the character they differ in; a
    shorter name, whose stretch has a character less, meets the longer one that
    leaves out the additional character.  So names meet only if they are a pair,
    apart from rare equal hashes, and no group of similar names is compared in
    full.
    """
    text, at = F.col("name"), F.col("at")
    char = lambda place: F.substring(text, place, F.lit(1))
    without = lambda start, size: F.concat(F.substring(text, F.lit(1), start), F.substring(text, start + size + 1, F.length(text)))
    starts = names.select("*", F.explode(F.sequence(F.lit(0), F.length("name"), F.lit(_STRETCH))).alias("start"))
    stretches = starts.select("*", F.explode(F.array(F.lit(_STRETCH), F.lit(_STRETCH - 1))).alias("size"))
    whole = F.col("size") < _STRETCH
    stretches = stretches.where(whole | (F.col("start") < F.length("name")))
    # The hash decides where a row goes and is computed again there, so that it needn't be sent.
    outside = F.xxhash64("start", without(F.col("start"), F.col("size")))
    met = stretches.repartition(outside).select("*", outside.alias("outside"))
    places = F.sequence(F.col("start") + 1, F.least(F.col("start") + _STRETCH, F.length("name")))
    listed = met.select("name", "cards", "outside", F.explode(F.when(whole, F.array(F.lit(0))).otherwise(places)).alias("at"))
    before, after = F.when(at > 1, char(at - 1)).otherwise(""), char(at + 1)
    shorter = F.struct(
        "name",
        "cards",
        "at",
        ((at > 0) & before.isin("", " ") & (after == ".")).alias("initial"),
        # In a run of equal characters it makes no difference which one is left out.
        (before != char(at)).alias("leads_run"),
    )
    rest = F.xxhash64(F.when(at == 0, text).otherwise(without(at - 1, F.lit(1))))
    same_rest = Window.partitionBy("rest", "outside")
    groups = listed.select(shorter.alias("a"), rest.alias("rest"), "outside").select("a", F.collect_list("a").over(same_rest).alias("group"))
    pairs = groups.where((F.size("group") > 1) & ~F.col("a.initial")).select("a", F.explode("group").alias("b"))
    replaced = (F.col("a.at") > 0) & (F.col("a.at") == F.col("b.at")) & ~F.col("b.initial") & (F.col("a.name") < F.col("b.name"))
    inserted = (F.col("a.at") == 0) & (F.col("b.at") > 0) & F.col("b.leads_run")
    pairs = pairs.where(replaced | inserted).where(F.levenshtein("a.name", "b.name") == 1)
    ordered = lambda field: [F.when(F.col("a.name") < F.col("b.name"), F.col(f"{x}.{field}")).otherwise(F.col(f"{y}.{field}")) for x, y in ("ab", "ba")]
    (name_a, name_b), (cards_a, cards_b) = ordered("name"), ordered("cards")
    return pairs.select(name_a.alias("name_a"), name_b.alias("name_b"), cards_a.alias("cards_a"), cards_b.alias("cards_b"))


def similar_holder_names(spark: SparkSession, folder: str) -> DataFrame:
    """Holder names that differ by a single character, with the number of cards under each."""
    return one_character_apart(holder_names(read_card_records(spark, folder)))


SIMILAR_HOLDER_NAMES_SQL = """
WITH names AS (
  SELECT regexp_replace(trim(lower(holder)), ' +', ' ', 'g') AS name, count(DISTINCT card_number) AS cards
  FROM card_records WHERE trim(holder) <> '' GROUP BY 1),
pairs AS (
  SELECT a.name AS name_a, b.name AS name_b, a.cards AS cards_a, b.cards AS cards_b,
         list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])[1] AS i
  FROM names a JOIN names b ON a.name < b.name AND length(b.name) BETWEEN length(a.name) - 1 AND length(a.name) + 1
    AND (left(a.name, length(a.name) // 2) = left(b.name, length(a.name) // 2)
         OR right(a.name, (length(a.name) - 1) // 2) = right(b.name, (length(a.name) - 1) // 2)))
SELECT name_a, name_b, cards_a, cards_b FROM pairs
WHERE (length(name_a) = length(name_b)
       AND name_a[:i - 1] = name_b[:i - 1] AND name_a[i + 1:] = name_b[i + 1:]
       AND NOT ((i = 1 OR name_a[i - 1] = ' ') AND name_a[i + 1] = '.'))
   OR list_contains(list_transform(range(1, length(name_a) + 1), lambda j: name_a[:j - 1] || name_a[j + 1:]), name_b)
   OR list_contains(list_transform(range(1, length(name_b) + 1), lambda j: name_b[:j - 1] || name_b[j + 1:]), name_a)
"""
