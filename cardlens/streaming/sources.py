"""File stream inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Default bound on input files per micro-batch: keeps a persisted micro-batch
# and the state update of one trigger bounded however large the folder is.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files at `path`, in the order they appear.

    `path` is a table folder, or a single Parquet file (read through a glob
    that matches only it, with its folder as the base path).  Files are picked
    up oldest first, from nested folders too; `max_files_per_trigger` bounds
    each micro-batch.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
