"""The operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm import (
    chat_trees,
    decontamination,
    html_extraction,
    katz_scoring,
    order_minhash,
    periodic_runs,
    quality_rules,
    repeated_spans,
    source_mixing,
    vantage_trees,
)
from cardlens.llm import token_counts as tokens
from cardlens.llm import toxicity as toxic
from cardlens.llm.tables import written
from cardlens.sources.card_records import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def remainder(divisor: int) -> Column:
    """crc32 of doc_id as text, modulo `divisor`: splits documents for training and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def chat_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted, read back, and summed up by digests of its turns and its loss text.

    A conversation is a thread: each turn answers the one before it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("node_id"))
    messages = numbered.select(
        F.col("conv_id").alias("tree_id"), "node_id", "role", "text", F.lit(0.0).alias("score"),
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
    )
    # Written once: formatting reads the messages several times.
    chats = chat_trees.format_branches(written(messages, "chat-messages"))
    read = chats.select(
        F.col("tree_id").alias("conv_id"),
        chat_trees.formatted(F.col("segments")).alias("formatted"),
        chat_trees.read_loss_text(F.col("segments")).alias("loss"),
    )
    read = read.withColumn("turns", chat_trees.read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at weights 5, 2, 1 takes."""
    mixed = source_mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the word-level BPE vocabulary in $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return tokens.token_counts(table(spark, folder, "documents"), file.read())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(remainder(4) != 2).select("doc_id", "toxic")
    model = toxic.fit_toxicity(toxic.labelled_sample(docs, labels))
    scored = toxic.toxicity(docs, model)
    return scored.select(
        "doc_id",
        (remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_extraction.extract_main_text(table(spark, folder, "pages"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return vantage_trees.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return order_minhash.duplicate_classes(table(spark, folder, "documents"))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cut = repeated_spans.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learned from six sevenths of them."""
    scores = katz_scoring.katz_scores(table(spark, folder, "documents"), remainder(7) != 2)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scores.select("doc_id", (remainder(7) == 2).alias("held_out"), *columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage's item."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What rules count in every document, and whether it is kept: neither very short nor mostly repetition, and likely good."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~failed & (F.col("quality") >= 0.5)
    return judged.select("doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"), "quality")


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with the most periods, and digests of all and of what is left."""
    found = periodic_runs.collapse_runs(docs)
    # Runs are compared by periods, by cross-multiplying; the first of equal ones stays.
    better = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", none, lambda best, r: F.when(better(best, r), r).otherwise(best))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.transform("runs", lambda r: F.concat(line(r), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.explode(F.array(best)).alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.*",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
