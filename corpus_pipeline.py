"""From raw documents to a training mix: five filters and edits, each over all that the last one kept.

Each stage is a function of (spark, docs, folder), where `folder` holds the
tables labels and benchmark.  All but the last return the columns of
documents.  `run` writes every stage's result and reads it again, so that a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.decontamination import benchmark_matches
from cardlens.llm.order_minhash import duplicate_classes
from cardlens.llm.queries import table
from cardlens.llm.repeated_spans import remove_repeats
from cardlens.llm.source_mixing import mix_sources
from cardlens.llm.tables import joined_by_size, written
from cardlens.llm.toxicity import fit_toxicity, labelled_sample, toxicity

#: Documents with at least this toxicity score go.
TOXIC = 0.3

#: The packed column.
OTHERS = "_others"


def _slim(docs: DataFrame, *needed: str) -> DataFrame:
    """What an operator needs of `docs`, with all other columns packed into one, so that none clashes with what it adds.

    Its doc_id is a hash of doc_id and text: rows that share a doc_id but not
    their text are different documents.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in needed])
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), *needed, others.alias(OTHERS))


def _whole(slim: DataFrame, docs: DataFrame, *needed: str, added: tuple[str, ...] = ()) -> DataFrame:
    """The columns of `docs` again, after `_slim` with the same `needed`, and those `added`."""
    unpacked = [F.col(c) if c in needed else F.col(f"{OTHERS}.`{c}`").alias(c) for c in docs.columns if c not in added]
    return slim.select(*unpacked, *added)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, stays under TOXIC."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(labelled_sample(docs, labels))
    return _whole(toxicity(_slim(docs, "text"), model).where(F.col("score") < TOXIC), docs, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each class of near duplicates: the one with the smallest doc_id.

    Of rows that share doc_id and text, the one with the smallest values stays.
    """
    slim = _slim(docs, "text")
    classes = written(duplicate_classes(slim.select("doc_id", "text")), "duplicate-classes")
    own_ids = slim.select("doc_id", F.col(f"{OTHERS}.doc_id").alias("own_id"))
    first = classes.join(own_ids, "doc_id").groupBy("class_id").agg(F.min(F.struct("own_id", "doc_id")).alias("first"))
    kept = _without(slim, classes.join(first.select("first.doc_id"), "doc_id", "left_anti").select("doc_id").distinct())
    again = written(classes.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-rows")
    if not again.isEmpty():
        single = joined_by_size(kept, again, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", OTHERS)).alias("row"))
        kept = joined_by_size(kept, again, "doc_id", "left_anti").unionByName(single.select("doc_id", "row.*"))
    return _whole(kept, docs, "text")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur more than once.

    A character that a cut splits goes as a whole; n_chars is counted anew.
    """
    kept = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(kept)
    cut = _whole(remove_repeats(_slim(docs, "text")).withColumn("text", text), docs, "text")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    slim = _slim(docs, "text")
    leaks = benchmark_matches(slim.select("doc_id", "text"), table(spark, folder, "benchmark"))
    return _whole(_without(slim, leaks.select("doc_id").distinct()), docs, "text")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a mix of the sources takes words of, with how many: see `mix_sources`.

    A column of the documents gives way to one of the mix with the same name.
    """
    mixed = mix_sources(_slim(docs, "text", "source")).where(F.col("taken") > 0)
    return _whole(mixed, docs, "text", "source", added=("size", "source_size", "target", "taken"))


def _without(slim: DataFrame, dropped: DataFrame) -> DataFrame:
    return joined_by_size(slim, written(dropped, "dropped-documents"), "doc_id", "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of `folder` after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
