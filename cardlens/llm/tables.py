"""Written intermediate results: one computation, read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.outputs import run_dir

#: Makes Spark delete the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows that Spark and a Python worker hand each other at a time; both hold them in memory outside the heap.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def written(df: DataFrame, name: str, batch_rows: int = 1000) -> DataFrame:
    """`df` written as Parquet to the session's shared work folder, and read back.

    Cuts the lineage without depending on any executor's own disk: a later
    step that loses an executor rereads the files.  What Spark shuffled for the
    write is deleted after it, as nothing reads it again.  Python functions in
    `df` get at most `batch_rows` rows at a time, as whole texts are large.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = {CLEAN_UP: spark.conf.get(CLEAN_UP, "false"), BATCH_ROWS: spark.conf.get(BATCH_ROWS)}
    spark.conf.set(CLEAN_UP, "true")
    spark.conf.set(BATCH_ROWS, str(batch_rows))
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def joined_by_size(rows: DataFrame, found: DataFrame, key: str, how: str = "inner", most_rows: int = 250_000) -> DataFrame:
    """`rows` joined with `found`, which must be a written table; sent to every executor only if it has few rows."""
    return rows.join(F.broadcast(found) if found.limit(most_rows + 1).count() <= most_rows else found, key, how)
