"""Card reports kept current as card records stream in.

Both jobs are streaming aggregations whose state lives in the checkpoint: the
per-year extremes keep one row per issue year, the limit statistics keep the
histogram of credit limits (one row per distinct limit), from which each
micro-batch derives the exact median and mode.  Every micro-batch writes the
complete current result as a snapshot; readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.columns import issue_year
from cardlens.operators.stats import median_mode_from_histogram
from cardlens.outputs import BatchLog
from cardlens.schema import CARD_RECORDS_SCHEMA
from cardlens.streaming.sources import DEFAULT_MAX_FILES_PER_TRIGGER, read_parquet_stream

EXTREMES_SCHEMA = T.StructType(
    [
        T.StructField("issue_year", T.IntegerType()),
        T.StructField("min_card_number", T.LongType()),
        T.StructField("max_card_number", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)

LIMIT_STATS_SCHEMA = T.StructType(
    [T.StructField("median_limit", T.DoubleType()), T.StructField("mode_limit", T.IntegerType())]
)


def _start(agg: DataFrame, log: BatchLog, checkpoint: str, finish, available_now: bool, processing_time):
    def process(df: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"snapshot": finish(df)})

    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_year_extremes(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep lowest / highest card number and record count per issue year."""
    records = read_parquet_stream(
        spark, source, CARD_RECORDS_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    agg = records.groupBy(issue_year().alias("issue_year")).agg(
        F.min("card_number").alias("min_card_number"),
        F.max("card_number").alias("max_card_number"),
        F.count(F.lit(1)).alias("records"),
    )
    return _start(agg, BatchLog(spark, out_root), checkpoint, lambda df: df, available_now, processing_time)


def start_limit_median_mode(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the exact median and mode of credit limits over all records so far."""
    records = read_parquet_stream(
        spark, source, CARD_RECORDS_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    hist = records.groupBy("credit_limit").agg(F.count(F.lit(1)).alias("count"))

    def finish(df: DataFrame) -> DataFrame:
        return median_mode_from_histogram(df.where(F.col("credit_limit").isNotNull()), "credit_limit")

    return _start(hist, BatchLog(spark, out_root), checkpoint, finish, available_now, processing_time)


def read_snapshot(spark: SparkSession, out_root: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot of a streaming report."""
    return BatchLog(spark, out_root).read("snapshot", schema, latest_only=True)
