"""Where jobs write, and how a write is made safe to repeat.

Jobs write under the shared folder the session names in `spark.checkpoint.dir`
(the same folder `DataFrame.checkpoint()` uses), so every executor and a
restarted driver see the same files.  Only a local session without that
setting gets a private folder of its own.

`BatchLog` gives per-batch writes an exactly-once effect without deleting
anything: each attempt writes to its own folder, and a batch counts only once
a row naming its attempt is appended to a commit table.  Readers take the
committed attempts only, so a half-written attempt left by a lost driver is
never read, and a replayed batch that is already committed is skipped.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a private one only for local runs."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # sessions without a local SparkContext only expose the SQL conf
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        return configured.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    local = tempfile.mkdtemp(prefix="cardlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/cardlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark))


# One commit row per batch, stored under commits/batch_id=<n>/.
_COMMIT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("attempt", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)
_COMMIT_SCHEMA = T.StructType(
    _COMMIT_ROW_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), False)]
)


def _unless_missing(error: AnalysisException) -> None:
    """Raise `error` again, unless it says that a path isn't there."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class BatchLog:
    """Named outputs written once per batch id under `root`, with a commit table.

    Layout: `root/<output>/batch_id=<n>/attempt=<a>/part-*` for data and
    `root/commits/batch_id=<n>/` for the row that commits batch n.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame:
        try:
            return (
                self.spark.read.schema(_COMMIT_SCHEMA)
                .option("basePath", self._commits_path)
                .parquet(self._commits_path)
            )
        except AnalysisException as error:
            _unless_missing(error)
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def is_committed(self, batch_id: int) -> bool:
        """Whether `batch_id` is committed; reads only that batch's commit folder."""
        try:
            rows = self.spark.read.schema(_COMMIT_ROW_SCHEMA).parquet(
                f"{self._commits_path}/batch_id={batch_id}"
            )
        except AnalysisException as error:
            _unless_missing(error)
            return False
        return bool(rows.limit(1).count())

    def last_committed(self) -> int | None:
        row = self.commits().agg(F.max("batch_id").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def write(self, batch_id: int, outputs: dict[str, DataFrame], partition_by=()) -> bool:
        """Write every output of `batch_id`, then commit; False if it was already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = "a" + uuid.uuid4().hex
        for name, df in outputs.items():
            writer = df.write.mode("errorifexists")
            cols = [c for c in partition_by if c in df.columns]
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}")
        commit = self.spark.createDataFrame([(attempt,)], "attempt string").select(
            "attempt", F.current_timestamp().alias("committed_at")
        )
        commit.coalesce(1).write.mode("append").parquet(f"{self._commits_path}/batch_id={batch_id}")
        return True

    def read(self, name: str, schema: T.StructType, latest_only: bool = False) -> DataFrame:
        """Rows of output `name` from committed attempts (only the newest batch if asked).

        The newest batch is read from its own folder, named by the commit
        table, so no other batch folder is listed.
        """
        if latest_only:
            newest = self.commits().orderBy(F.col("batch_id").desc()).select("batch_id", "attempt").first()
            if newest is None:
                return self.spark.createDataFrame([], schema)
            path = f"{self.root}/{name}/batch_id={newest['batch_id']}/attempt={newest['attempt']}"
            return self.spark.read.schema(schema).parquet(path)
        commits = self.commits().select("batch_id", "attempt")
        full = T.StructType(
            schema.fields
            + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
        )
        try:
            data = (
                self.spark.read.schema(full)
                .option("basePath", f"{self.root}/{name}")
                .parquet(f"{self.root}/{name}")
            )
        except AnalysisException as error:
            _unless_missing(error)  # no batch had rows for this output yet
            return self.spark.createDataFrame([], schema)
        return data.join(commits, ["batch_id", "attempt"], "left_semi").select(
            *[f.name for f in schema.fields]
        )
