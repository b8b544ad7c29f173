"""Loading delivered card files continuously.

Deliveries arrive as Parquet files of lines (the card_file_lines layout).  The
streaming query keeps, in Spark's state store, one row per file name: its
earliest arrival and the header line of that delivery.  It runs as an update-
mode aggregation unioned with the raw lines, so each micro-batch receives its
lines together with the current first arrival and header of every file they
belong to.  Lines of any later delivery of a file name are dropped; lines of
an earliest delivery that continues from an earlier micro-batch are parsed
with the header kept in state.  Data lines of an earliest delivery that land
before its header line wait in a `pending` output and are parsed in the
micro-batch that brings the header; until then the quarantine reports them
with reason 'header', as the batch load would.  Parsing is the batch load's
(same rules, same outcome table), and each micro-batch is written through a
`BatchLog`, so a replayed batch is written once.

The state grows by one small row per file name and each micro-batch touches
only its own files; on a cluster, the RocksDB state store provider keeps it
off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlens.outputs import BatchLog
from cardlens.schema import CARD_FILE_LINES_SCHEMA
from cardlens.functions.csv_text import is_blank_line
from cardlens.sources.card_files import (
    OUTCOME_SCHEMA,
    REASON_HEADER,
    layouts_from_headers,
    outcome_side,
    outcome_table,
    parse_lines,
)
from cardlens.streaming.sources import DEFAULT_MAX_FILES_PER_TRIGGER, read_parquet_stream

FILE_ROW = "file"
LINE_ROW = "line"

# Lines waiting for their delivery's header.
PENDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def files_and_lines(lines: DataFrame) -> DataFrame:
    """The line stream plus, per file name, its earliest arrival and header line.

    Rows carry `kind`: FILE_ROW rows hold (file_name, arrived_at = earliest
    arrival so far, line = that delivery's line 1 or NULL, seen = lines of that
    file name so far); LINE_ROW rows are the input lines.  In update mode a file row is emitted in every
    micro-batch that holds lines of that file.
    """
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.min_by(F.when(F.col("line_no") == 1, F.col("line")), F.struct("arrived_at", "line_no")).alias(
            "line"
        ),
        F.count(F.lit(1)).alias("seen"),
    )
    return files.select(
        F.lit(FILE_ROW).alias("kind"), "file_name", "arrived_at", F.lit(1).alias("line_no"), "line", "seen"
    ).unionByName(
        lines.select(
            F.lit(LINE_ROW).alias("kind"), "file_name", "arrived_at", "line_no", "line", F.lit(1).cast("long").alias("seen")
        )
    )


def headers_by_file(batch: DataFrame) -> DataFrame:
    """Which files of a micro-batch of `files_and_lines` rows bring or lack the header of their earliest delivery.

    Columns: file_name; `brings_header` if this batch has the header and earlier
    ones had lines of the file, which may wait for it; `lacks_header` if this
    batch has data lines whose header has yet to arrive.
    """
    is_file = F.col("kind") == FILE_ROW
    is_data = (F.col("line_no") > 1) & ~is_blank_line(F.col("line"))
    earliest = lambda rows: F.min(F.when(rows, F.col("arrived_at")))
    # No line arrived before its file's first arrival, so the earliest one tells whether any is of that delivery.
    files = batch.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        earliest(is_file).alias("first_arrival"),
        F.bool_or(is_file & F.col("line").isNotNull()).alias("has_header"),
        F.sum(F.when(is_file, F.col("seen")).otherwise(-F.col("seen"))).alias("seen_earlier"),
        earliest(~is_file & (F.col("line_no") == 1)).alias("header"),
        earliest(~is_file & is_data).alias("data"),
    )
    return files.select(
        "file_name",
        (F.col("has_header") & (F.col("seen_earlier") > 0) & (F.col("header") == F.col("first_arrival"))).alias("brings_header"),
        (~F.col("has_header") & (F.col("data") == F.col("first_arrival"))).alias("lacks_header"),
    )


def load_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> bool:
    """Parse one micro-batch of `files_and_lines` rows and commit it.

    Returns False, writing nothing, if the batch was already committed.
    """
    if log.is_committed(batch_id):
        return False
    batch = batch.persist()
    try:
        heads = batch.where(F.col("kind") == FILE_ROW).select(
            "file_name", F.col("arrived_at").alias("first_arrival"), "line"
        )
        lines = batch.where(F.col("kind") == LINE_ROW).select(*PENDING_SCHEMA.fieldNames())
        ready = heads.where(F.col("line").isNotNull())
        # One pass tells whether lines are released or held, and fills the cache before other stages read it.
        # Mostly there are none, and neither the earlier commits nor the lines are searched for them.
        found = headers_by_file(batch).agg(F.bool_or("brings_header").alias("release"), F.bool_or("lacks_header").alias("hold")).first()
        arriving = lines
        if found.release:
            # Files whose header line is in this batch take back their waiting lines.
            header_here = (
                lines.where(F.col("line_no") == 1)
                .select("file_name", F.col("arrived_at").alias("first_arrival"))
                .join(ready.select("file_name", "first_arrival"), ["file_name", "first_arrival"], "left_semi")
            )
            released = (
                log.read("pending", PENDING_SCHEMA)
                .withColumn("first_arrival", F.col("arrived_at"))
                .join(header_here, ["file_name", "first_arrival"], "left_semi")
                .drop("first_arrival")
            )
            arriving = lines.unionByName(released)
        outcomes = outcome_table(parse_lines(arriving, layouts_from_headers(ready)))
        outputs = {"lines": outcomes}
        # Waiting lines are rare; writing them only when present keeps the pending folder small to list.
        if found.hold:
            waiting = heads.where(F.col("line").isNull()).select("file_name", "first_arrival")
            outputs["pending"] = (
                lines.where((F.col("line_no") > 1) & ~is_blank_line(F.col("line")))
                .withColumn("first_arrival", F.col("arrived_at"))
                .join(waiting, ["file_name", "first_arrival"], "left_semi")
                .drop("first_arrival")
            )
        return log.write(batch_id, outputs, partition_by=["outcome"])
    finally:
        batch.unpersist()


def start_card_file_load(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the continuous load of the deliveries at `source` into `out_root`.

    `available_now` processes what has arrived and stops; otherwise the query
    runs on `processing_time` triggers until stopped.
    """
    log = BatchLog(spark, out_root)
    lines = read_parquet_stream(
        spark, source, CARD_FILE_LINES_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    writer = (
        files_and_lines(lines)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: load_batch(log, df, bid))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_streamed_outcomes(spark: SparkSession, out_root: str, outcome: str) -> DataFrame:
    """Loaded rows or quarantined lines of every committed micro-batch.

    The quarantine includes lines still waiting for their header, with
    reason 'header'.
    """
    log = BatchLog(spark, out_root)
    outcomes = log.read("lines", OUTCOME_SCHEMA)
    side = outcome_side(outcomes, outcome)
    if outcome != "rejected":
        return side
    waiting = log.read("pending", PENDING_SCHEMA).join(
        outcomes.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"
    )
    return side.unionByName(waiting.select("file_name", "line_no", "line", F.lit(REASON_HEADER).alias("reason")))
